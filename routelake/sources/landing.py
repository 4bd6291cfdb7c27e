"""The landing zone: delivered trip lines, and the trips they stand for.

A landing row is one line of a delivered CSV file together with the file's
name (``source_file``) and arrival time (``landed_at``). A file may be
delivered more than once under the same name; only its first delivery counts.
Lines repeated inside a file are all trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from routelake.operators.relational import checked_broadcast
from routelake.schemas import LANDING, LANDING_FIELDS, TRIP_CSV, TRIP_FIELDS

# Upper bound on distinct delivered files for which the first-delivery table
# (file name and arrival, roughly 100 bytes a row) is broadcast; past it the
# filter runs as a shuffled semi join, which adaptive execution can split.
MAX_BROADCAST_FILES = 1_000_000


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Landing rows already collected into a table (CSV fields, file name, arrival)."""
    return spark.read.schema(LANDING).parquet(path).select(*LANDING_FIELDS)


def read_landing_csv(spark: SparkSession, path: str, root: str | None = None, infer: bool = False) -> DataFrame:
    """Delivered CSV files under ``path`` as landing rows.

    By default the schema is fixed, never inferred: every field stays text,
    and a file whose header names the columns in another order fails the read
    instead of being misread by position. ``infer=True`` infers types instead
    (an extra pass over the files; one bad time then types the whole column
    as text, so later loads can disagree). Dated subfolders are read
    recursively. ``source_file`` is the file path (relative to
    ``root`` when given) and ``landed_at`` its modification time.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE").option("recursiveFileLookup", True)
    if infer:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(TRIP_CSV).option("enforceSchema", False)
    df = reader.csv(path)
    file_path = F.col("_metadata.file_path")
    if root:
        prefix = root.rstrip("/") + "/"
        file_path = F.when(F.instr(file_path, prefix) > 0,
                           F.substring_index(file_path, prefix, -1)).otherwise(file_path)
    return df.select(*TRIP_FIELDS,
                     file_path.alias("source_file"),
                     F.col("_metadata.file_modification_time").alias("landed_at"))


def first_deliveries(landing: DataFrame, max_broadcast_files: int = MAX_BROADCAST_FILES) -> DataFrame:
    """Rows of each file's first delivery (its earliest ``landed_at``).

    The per-file arrival table has one row per delivered file, so it is
    broadcast into a semi join once its size is checked; the landing rows are
    never shuffled. A hot file costs nothing extra: the partial aggregate
    folds it map-side.
    """
    firsts = landing.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    firsts = checked_broadcast(firsts, max_broadcast_files)
    return landing.join(firsts, ["source_file", "landed_at"], "left_semi").select(*landing.columns)


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of a data folder: first deliveries of its ``trip_landing`` table."""
    return first_deliveries(read_landing(spark, table_path(data_dir, "trip_landing")))
