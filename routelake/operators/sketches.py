"""Frequent items with a mergeable Misra-Gries summary.

Each input partition is summarised by Arrow into at most ``k`` counters
(many batches in, one small table out); the summaries are summed by a
shuffle over at most ``k`` rows per partition. With ``k + 1 > 1 / error`` an
item's summed counter undercounts its true frequency f by less than
``error * N`` and never overcounts, so keeping counters of at least
``(support - error) * N`` returns every item with f >= support * N and none
with f < (support - error) * N.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F, types as T

# Ship this module's code with the task, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _counted(rows: pa.Table, keys: Sequence[str]) -> pa.Table:
    """One row for each item, its counts added up."""
    return (rows.group_by(list(keys), use_threads=False).aggregate([("_count", "sum")])
            .rename_columns({"_count_sum": "_count"}).select([*keys, "_count"]))


def _reduce(counts: pa.Table, k: int) -> pa.Table:
    """Misra-Gries step: keep counters above the (k+1)-th largest, less that value."""
    if len(counts) <= k:
        return counts
    sizes = counts["_count"].to_numpy()
    floor = int(np.partition(sizes, len(sizes) - k - 1)[len(sizes) - k - 1])
    kept = counts.filter(pa.array(sizes > floor))
    return kept.set_column(len(kept.column_names) - 1, "_count", pc.subtract(kept["_count"], floor))


def _summarize(keys: Sequence[str], k: int, fold_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting, rows = [], [], 0

        def fold() -> None:
            counts[:] = [_reduce(_counted(pa.concat_tables([*counts, *waiting]), keys), k)]
            waiting.clear()

        for batch in batches:
            waiting.append(pa.Table.from_batches([batch]).append_column("_count", pa.array(np.ones(len(batch), np.int64))))
            rows += len(batch)
            if rows >= fold_rows:
                fold()
                rows = 0
        if waiting:
            fold()
        yield from (batch for table in counts for batch in table.to_batches())
    return run


def frequent_items(df: DataFrame, keys: Sequence[str], support: float, error: float,
                   count_name: str = "count", total=None, fold_rows: int = 200_000) -> DataFrame:
    """Items (distinct ``keys`` tuples) carrying at least ``support`` of all rows, approximately counted.

    The estimate lies in [f - error * N, f]. Rows whose keys hold NULL are
    counted as their own items. ``total`` (a Column) replaces N, the row count
    of ``df``, when shares are of a larger population. Counters are cut to their
    number after every ``fold_rows`` rows or more: fewer cuts lose less of each count.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    k = math.floor(1 / error)  # k + 1 > 1 / error
    key_fields = [df.schema[c] for c in keys]
    schema = T.StructType(key_fields + [T.StructField("_count", T.LongType())])
    summaries = df.select(*keys).mapInArrow(_summarize(keys, k, fold_rows), schema)
    merged = summaries.groupBy(*keys).agg(F.sum("_count").alias(count_name))
    if total is None:
        total = df.agg(F.count(F.lit(1))).scalar()
    return merged.where(F.col(count_name) >= F.lit(support - error) * total)
