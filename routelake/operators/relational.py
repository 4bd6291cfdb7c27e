"""Joins, top-k, ranking and distinct counting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    The size is counted first (one small job over the columns ``df`` needs);
    a larger side is left to the planner, which shuffles it, and adaptive
    execution can still split skewed partitions.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str], max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys`` (uncorrelated ``IN``); a NULL key matches nothing."""
    right = checked_broadcast(keys.select(*on).distinct(), max_broadcast_rows)
    return df.join(right, list(on), "left_semi")


def top_k_by_count(df: DataFrame, key: str, k: int, count_name: str = "trips") -> DataFrame:
    """The ``k`` most frequent values of ``key``; ties go to the smaller key, NULL last.

    Partial aggregation folds a hot key map-side; the final sort runs over
    one row per key value and keeps ``k``.
    """
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.desc(count_name), F.asc_nulls_last(key))
            .limit(k))


# A sort order as (column, direction) pairs; direction names a pyspark.sql.functions sort
# function: "asc", "desc", "asc_nulls_first", "asc_nulls_last", "desc_nulls_first", "desc_nulls_last".
SortSpec = Sequence[tuple[str, str]]


def sort_columns(spec: SortSpec, prefix: str = "") -> list[Column]:
    return [getattr(F, direction)(f"{prefix}{name}") for name, direction in spec]


def rank_all(df: DataFrame, spec: SortSpec, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Competition rank (1, 1, 3) of every row under ``spec``.

    Rows with equal sort keys tie, so rows are first counted per distinct key
    (a hot tie becomes one row). The keys are range-partitioned in sort order and written once to the shared folder,
    so partition ids stay fixed if a task is retried; each partition ranks its
    own keys, and a table with one row per partition supplies the offsets:
    rank = rows in earlier partitions + rows before the key in its partition + 1.
    """
    from routelake.session import new_run_dir
    spark = df.sparkSession
    keys = [k for k, _ in spec]
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    order = sort_columns(spec)
    ranged = (counted.repartitionByRange(partitions, *order) if partitions
              else counted.repartitionByRange(*order)).withColumn("_pid", F.spark_partition_id())
    path = new_run_dir(spark, "rank")
    ranged.write.mode("overwrite").parquet(path)
    ranged = spark.read.parquet(path)
    before = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_pid").agg(F.sum("_n").alias("_total"))
               .withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0))))
    ranks = (local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
             .select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                     (F.col("_offset") + F.col("_before") + 1).cast("int").alias(name)))
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    return df.join(ranks, cond).drop(*[f"_k_{k}" for k in keys])


def top_with_ties(df: DataFrame, spec: SortSpec) -> DataFrame:
    """Every row whose sort key equals the best under ``spec`` (ties all kept).

    The best key comes from a distributed top-1 sort; that one row is
    broadcast into a null-safe semi join.
    """
    keys = [k for k, _ in spec]
    best = (df.select(*keys).orderBy(*sort_columns(spec)).limit(1)
            .select(*[F.col(k).alias(f"_b_{k}") for k in keys]))
    cond = [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys]
    return df.join(F.broadcast(best), cond, "left_semi")


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under a total ``order``, numbered 1..n.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so a hot group sends at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def count_distinct_tuples(df: DataFrame, cols: Sequence[str], name: str = "n") -> DataFrame:
    """Exact number of distinct tuples, tuples holding NULL included (one row)."""
    return df.select(*cols).distinct().agg(F.count(F.lit(1)).alias(name))


def preview(df: DataFrame, n: int = 10, order: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in a total order when one is given (a top-n sort, no full sort)."""
    return (df.orderBy(*order) if order else df).limit(n)
