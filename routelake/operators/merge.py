"""Incremental loads: high-water marks, conflicting corrections and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from routelake.operators.relational import checked_broadcast


def rows_since(source: DataFrame, target: DataFrame, col: str) -> DataFrame:
    """Rows of ``source`` strictly newer than the greatest ``col`` in ``target``.

    The mark is a scalar subquery, computed once and inlined into the filter;
    an empty target has a NULL mark and keeps every row. Repeated rows are
    kept as often as they occur.
    """
    mark = target.agg(F.max(col)).scalar()
    return source.where(F.when(mark.isNull(), F.lit(True)).otherwise(F.col(col) > mark))


def change_versions(changes: DataFrame, key: str = "id") -> DataFrame:
    """Per key: ``versions`` (distinct rows, NULL equal to NULL) and ``rows`` (all rows).

    Exact repeats are folded by a whole-row aggregate first, map-side, so a
    key re-sent many times costs one row per version downstream.
    """
    per_row = changes.groupBy(*changes.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(key).agg(F.count(F.lit(1)).alias("versions"),
                                    F.sum("_copies").alias("rows"))


def change_conflicts(changes: DataFrame, target: DataFrame, key: str = "id",
                     max_broadcast_rows: int = 5_000_000) -> DataFrame:
    """Keys whose corrections arrive in two or more different versions.

    Columns: key, versions, rows, in_store (the target holds the key). Only
    the conflicting keys are broadcast into a semi join over the target.
    """
    conflicts = change_versions(changes, key).where(F.col("versions") > 1)
    keys = checked_broadcast(conflicts.select(key), max_broadcast_rows)
    hits = target.select(key).join(keys, key, "left_semi").distinct().withColumn("in_store", F.lit(True))
    return (conflicts.join(hits, key, "left")
            .select(key, "versions", "rows", F.coalesce("in_store", F.lit(False)).alias("in_store")))


def apply_changes(target: DataFrame, updates: DataFrame, key: str = "id",
                  max_broadcast_rows: int = 5_000_000) -> tuple[DataFrame, DataFrame]:
    """Merge ``updates`` into ``target`` by ``key``: (merged table, rejected keys).

    Exact repeated updates count once. A key with two or more different
    update rows is rejected and the target keeps its row. Every other update
    replaces the target row with its key or is added, taken whole. Applying
    the same updates again gives the same table.
    """
    updates = updates.select(*target.columns)
    versions = updates.distinct()
    counts = change_versions(updates, key)
    single = counts.where(F.col("versions") == 1).select(key)
    rejected = counts.where(F.col("versions") > 1).select(key)
    accepted = versions.join(single, key, "left_semi")
    replaced = checked_broadcast(single, max_broadcast_rows)
    merged = target.join(replaced, key, "left_anti").unionByName(accepted)
    return merged, rejected
