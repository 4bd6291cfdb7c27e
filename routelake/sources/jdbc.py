"""Database export over JDBC (the serving copies of silver and of the route table).

Connection details come from the caller. Points are stored as two double
columns each and rebuilt into structs when read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from routelake.schemas import ROUTE_FIELDS, SILVER_TRIPS


def flatten_points(df: DataFrame) -> DataFrame:
    """Point structs as ``<name>_lon`` / ``<name>_lat`` columns, for tables without struct types."""
    cols = []
    for field in df.schema.fields:
        if field.name in ("origin", "destination"):
            cols += [F.col(field.name)["lon"].alias(f"{field.name}_lon"),
                     F.col(field.name)["lat"].alias(f"{field.name}_lat")]
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def rebuild_points(df: DataFrame) -> DataFrame:
    out = df
    for name in ("origin", "destination"):
        lon, lat = f"{name}_lon", f"{name}_lat"
        if lon in df.columns:
            point = F.when(F.col(lon).isNotNull() | F.col(lat).isNotNull(),
                           F.struct(F.col(lon).alias("lon"), F.col(lat).alias("lat")))
            out = out.withColumn(name, point).drop(lon, lat)
    return out


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append",
               batchsize: int = 10_000, partitions: int | None = None) -> None:
    """Bulk write; one connection per partition, rows sent in batches."""
    out = flatten_points(df)
    if partitions:
        out = out.coalesce(partitions)
    props = {"batchsize": str(batchsize), "truncate": "true", **properties}
    out.write.jdbc(url, table, mode=mode, properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict) -> DataFrame:
    return rebuild_points(spark.read.jdbc(url, table, properties=properties))


def publish_silver(spark: SparkSession, silver_root: str, url: str, properties: dict) -> DataFrame:
    """Replace the database copies of the three silver datasets; report their row counts."""
    counts = []
    for name in ("trips", "route_counts", "region_weekly_avg"):
        df = spark.read.parquet(f"{silver_root}/{name}")
        if name == "trips":
            df = df.select(*[f.name for f in SILVER_TRIPS.fields])
        write_jdbc(df, url, name, properties, mode="overwrite")
        counts.append(read_jdbc(spark, url, name, properties)
                      .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def publish_routes(spark: SparkSession, routes: DataFrame, url: str, table: str, properties: dict,
                   staging_path: str, first_publish: bool = False) -> DataFrame:
    """Publish route rows batch by batch: batches in ``routes`` replace their rows, others stay.

    The merged table is materialised under ``staging_path`` before the
    database table is overwritten, so the write never reads what it replaces.
    ``first_publish`` creates the table; otherwise the current table must be
    readable, and any error reading it stops the publish instead of
    replacing the table with the new batches alone.
    """
    incoming = routes.select(*ROUTE_FIELDS)
    if first_publish:
        merged = incoming
    else:
        current = read_jdbc(spark, url, table, properties).select(*ROUTE_FIELDS)
        kept = current.join(incoming.select("batch_id").distinct(), "batch_id", "left_anti")
        merged = kept.unionByName(incoming)
    merged.write.mode("overwrite").parquet(staging_path)
    write_jdbc(spark.read.parquet(staging_path), url, table, properties, mode="overwrite")
    return read_jdbc(spark, url, table, properties).select(*ROUTE_FIELDS)
