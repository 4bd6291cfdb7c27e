"""The cleansed trip table for analysts: typed values, one spelling per label, each trip once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from routelake.functions.spatial import parse_point
from routelake.functions.temporal import parse_trip_time
from routelake.functions.text import strip_spaces
from routelake.operators.quality import read_checked_trips, write_checked_trips
from routelake.operators.relational import checked_broadcast
from routelake.sources.layers import read_layer, write_layer

MAX_BROADCAST_SPELLINGS = 1_000_000


def with_usual_spelling(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` with the most frequent spelling of ``label`` among those that differ only by case or outer white space.

    Ties go to the first spelling in code-point order; NULL stays. Rows are counted per
    spelling before spellings are compared, so a frequent label costs one row.
    """
    rows = rows.withColumn(label, strip_spaces(label))
    best = Window.partitionBy(F.lower(label)).orderBy(F.desc("_rows"), label)
    usual = (rows.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("_rows"))
             .select(F.col(label).alias("_spelling"), F.first(label).over(best).alias("_usual"))
             .where("_spelling <> _usual"))
    joined = rows.join(checked_broadcast(usual, MAX_BROADCAST_SPELLINGS), F.col(label) == F.col("_spelling"), "left")
    return joined.withColumn(label, F.coalesce("_usual", label)).drop("_spelling", "_usual")


def cleanse_trips(trips: DataFrame, path: str) -> DataFrame:
    """Write the cleansed trips under ``path`` and return them as written; ``lines`` counts the trips behind each.

    ``path/checked/status=rejected`` keeps the trips that fail a rule, with
    their reasons. The others are one row per region, datasource, origin,
    destination and time, whichever files reported them.
    """
    write_checked_trips(trips, f"{path}/checked")
    valid, _ = read_checked_trips(trips.sparkSession, f"{path}/checked")
    typed = valid.select("region", "datasource", parse_point("origin_coord").alias("origin"),
                         parse_point("destination_coord").alias("destination"), parse_trip_time("datetime").alias("datetime"))
    named = with_usual_spelling(with_usual_spelling(typed, "region"), "datasource")
    cleansed = named.groupBy(*typed.columns).agg(F.count(F.lit(1)).alias("lines"))
    write_layer(cleansed, f"{path}/trips", mode="overwrite")
    return read_layer(trips.sparkSession, f"{path}/trips", cleansed.schema)
