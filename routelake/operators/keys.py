"""Row keys and load stamps for the typed route table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F


# Times as text with all their digits and, for instants, in UTC: a key depends neither on the session's time zone nor on rounding.
JSON_TIMES = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def row_key(cols: Sequence[str | Column]) -> Column:
    """64-hex-digit key from the values of ``cols``.

    Built from the JSON of a named struct, so ('a', NULL) and (NULL, 'a') give
    different keys; it is stable across reruns of the same input, in any session time zone.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.sha2(F.to_json(F.struct(*parts), JSON_TIMES), 256)


def with_row_id(df: DataFrame, cols: Sequence[str | Column], name: str = "id") -> DataFrame:
    return df.withColumn(name, row_key(cols))


def with_load_time(df: DataFrame, at: datetime | Column | None = None, name: str = "created_at") -> DataFrame:
    """Stamp rows with a load time: the given literal or column, else the current time."""
    if at is None:
        value = F.current_timestamp()
    elif isinstance(at, Column):
        value = at
    else:
        value = F.lit(at).cast("timestamp")
    return df.withColumn(name, value)


def number_copies(df: DataFrame, name: str = "copy", at_once: int = 10_000) -> DataFrame:
    """Every row with its number among equal rows, from 0: what tells exact repeats apart wherever they are stored.

    Equal rows are counted, not gathered, and written out again ``at_once`` at a
    time, so that no task gets all copies of a frequent row.
    """
    last = F.count(F.lit(1)) - 1
    groups = df.groupBy(*df.columns).agg(last.alias("_last"))
    spread = groups.withColumn("_first", F.explode(F.sequence(F.lit(0), "_last", F.lit(at_once)))).hint("rebalance")
    numbers = F.sequence("_first", F.least("_last", F.col("_first") + (at_once - 1)))
    return spread.select(*df.columns, F.explode(numbers).alias(name))
