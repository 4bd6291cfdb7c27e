"""Datasets that are loaded batch by batch, where the last load of a batch counts.

Every load writes its rows to a folder of its own and then the names of its
batches to a log. Readers take each batch from the last load that names it, so
a reload replaces all earlier rows of a batch, whatever partitions they lie in and
even when none of its new rows is kept. A load that stops midway isn't in the log and
stays unseen. Nothing is deleted; earlier loads can be cleared away at leisure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from routelake.operators.relational import checked_broadcast
from routelake.session import list_names, path_exists

LOAD = "load_no"
LOG = "_batches"
MAX_BROADCAST_BATCHES = 1_000_000


def _name(batch: str | Column) -> Column:
    # Partition folders can't tell an empty name from a missing one.
    return F.nullif(F.col(batch) if isinstance(batch, str) else batch, F.lit(""))


def write_batches(rows: DataFrame, batches: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add ``rows`` as one load that replaces all ``batches`` (column batch_id); one writer at a time.

    Rows are rebalanced on the partition columns first, so a small batch makes
    one file and a hot one is split over several tasks.
    """
    taken = [int(name.split("=")[1]) for name in list_names(rows.sparkSession, path) if name.startswith(f"{LOAD}=")]
    load = f"{LOAD}={max(taken, default=0) + 1}"
    rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(f"{path}/{load}")
    batches.select(_name("batch_id").alias("batch_id")).distinct().write.parquet(f"{path}/{LOG}/{load}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of every batch's last load; none when nothing has been loaded."""
    if not path_exists(spark, f"{path}/{LOG}"):
        return spark.createDataFrame([], schema)
    load = StructField(LOAD, IntegerType())
    last = (spark.read.schema(StructType([schema["batch_id"], load])).parquet(f"{path}/{LOG}")
            .groupBy(F.col("batch_id").alias("_batch")).agg(F.max(LOAD).alias("_last")))
    rows = spark.read.schema(StructType([*schema.fields, load])).parquet(path)
    counts = (F.col(LOAD) == F.col("_last")) & _name("batch_id").eqNullSafe(F.col("_batch"))
    return rows.join(checked_broadcast(last, MAX_BROADCAST_BATCHES), counts, "left_semi").select(*schema.fieldNames())
