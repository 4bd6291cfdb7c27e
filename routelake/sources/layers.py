"""Parquet layers, the typed route table, JSON export and schema evolution."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from routelake.schemas import ROUTE_FIELDS, ROUTES


def read_layer(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A whole Parquet layer."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_layer(df: DataFrame, path: str, format: str = "parquet", mode: str = "append",
                partition_by: Sequence[str] = ()) -> None:
    """File sink for any layer: ``append`` adds rows, ``overwrite`` replaces the whole layer.

    Rows are rebalanced on the partition columns first, so a busy partition is
    split over several tasks and a quiet one makes one file.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.format(format).mode(mode).option("partitionOverwriteMode", "static").partitionBy(*partition_by).save(path)


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Expose DataFrames as named views for ad hoc, parameterised SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def write_routes(routes: DataFrame, path: str) -> None:
    """Write the typed route table, one folder per ``load_date`` and ``batch_id``.

    Creates the dataset when absent. Partitions are overwritten dynamically,
    so writing a batch again replaces only that batch's folder. Rows are
    rebalanced on the partition columns first: adaptive execution packs small
    batches into one file each and splits a hot batch over several tasks, so
    no task writes a file into every folder and none writes a third of a load.
    """
    (routes.select(*ROUTE_FIELDS)
     .hint("rebalance", "load_date", "batch_id")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_date", "batch_id")
     .parquet(path))


def read_routes(spark: SparkSession, path: str) -> DataFrame:
    """The typed route table with its declared types (partition values included)."""
    return spark.read.schema(ROUTES).parquet(path).select(*ROUTE_FIELDS)


def write_clustered(df: DataFrame, path: str, by: Sequence[str] = ("region", "origin.lon", "origin.lat"),
                    files: int | None = None) -> None:
    """Lay rows out in range-partitioned, sorted files for data skipping.

    Each file covers a narrow key range and row groups are sorted, so Parquet
    min/max statistics let a reader filtering on the leading key skip most
    files and row groups. This replaces secondary indexes.
    """
    keys = [F.col(c) for c in by]
    shaped = df.repartitionByRange(files, *keys) if files else df.repartitionByRange(*keys)
    shaped.sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)


def export_json(df: DataFrame, path: str) -> None:
    """Result rows as JSON lines, one object per row."""
    df.write.mode("overwrite").json(path)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet dataset whose later files add columns, read as the union of columns.

    Older rows read NULL for the added columns. Two files that give one column
    different types make the read fail instead of returning rows.
    """
    return spark.read.option("mergeSchema", True).parquet(path)
