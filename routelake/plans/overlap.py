"""Trips that two datasources seem to report both."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from routelake.functions.spatial import EARTH_RADIUS_KM, great_circle_km, parse_point, valid_point
from routelake.functions.temporal import clock_seconds
from routelake.functions.text import normalize_label
from routelake.plans.trips import TS, with_time
from routelake.session import new_run_dir

# Cells are this many times as wide as the distance allowed, so few trips need more than one cell along an axis.
CELL_WIDTHS = 8
TRIP = ["datasource", "at", "origin", "destination"]


def _positions() -> list[Column]:
    """Kilometres of both ends along three axes through the Earth's centre; no seam at the date line or the poles."""
    found = []
    for end in ("origin", "destination"):
        lon, lat = F.radians(f"{end}.lon"), F.radians(f"{end}.lat")
        found += [EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon), EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon), EARTH_RADIUS_KM * F.sin(lat)]
    return found


def source_overlap(trips: DataFrame, seconds: int = 120, km: float = 0.1) -> DataFrame:
    """For each two datasources, how many trips of the first the other seems to report too.

    Trips match when their times lie at most ``seconds`` and both their ends at
    most ``km`` apart. Equal trips are counted first. Each of them is then put
    in one cell of time and both places, and looked up in the cells that its
    surroundings touch: candidates meet in an equi-join, whatever the number of trips.
    """
    typed = with_time(trips).select(normalize_label("datasource").alias("datasource"), clock_seconds(TS).alias("at"),
                                    parse_point("origin_coord").alias("origin"), parse_point("destination_coord").alias("destination"))
    # Typed trips are written before they are tested: every test would parse the texts again.
    spark, path = trips.sparkSession, new_run_dir(trips.sparkSession, "typed-trips")
    typed.groupBy(*TRIP).agg(F.count(F.lit(1)).alias("trips")).write.parquet(path)
    distinct = (spark.read.parquet(path)
                .where(F.col("datasource").isNotNull() & F.col("at").isNotNull() & valid_point("origin") & valid_point("destination")))
    axes = [(F.col("at").cast("double"), float(seconds)), *[(position, km) for position in _positions()]]

    def cells(slack: float) -> list[Column]:
        """Hash of the cell on every axis, ``slack`` times the distance allowed away from the trip."""
        return [F.xxhash64(F.lit(n), F.floor((value + slack * reach) / (CELL_WIDTHS * reach)).cast("bigint")) for n, (value, reach) in enumerate(axes)]

    # Only a cell's hash is shuffled; trips that meet by chance are told apart by their distance.
    held = distinct.select(reduce(Column.bitwiseXOR, cells(0.0)).alias("cell"), *[F.col(name).alias(f"other_{name}") for name in TRIP])
    slack = 1.001  # rounding can't hide a match at the very edge
    lowest, highest = cells(-slack), cells(slack)
    # A trip's surroundings touch one or two cells on each axis, and every combination of those.
    steps = F.filter(F.array(*[low.bitwiseXOR(high) for low, high in zip(lowest, highest)]), lambda step: step != 0)
    touched = F.aggregate(steps, F.array(reduce(Column.bitwiseXOR, lowest)),
                          lambda found, step: F.concat(found, F.transform(found, lambda cell: cell.bitwiseXOR(step))))
    asking = distinct.select(*TRIP, "trips", F.explode(touched).alias("cell"))
    near = ((F.col("datasource") != F.col("other_datasource")) & (F.abs(F.col("at") - F.col("other_at")) <= seconds)
            & (great_circle_km("origin", "other_origin") <= km) & (great_circle_km("destination", "other_destination") <= km))
    matched = (asking.join(held, "cell").where(near).select(*TRIP, "trips", F.col("other_datasource").alias("other")).distinct()
               .groupBy("datasource", "other").agg(F.sum("trips").alias("matched")))
    totals = distinct.groupBy("datasource").agg(F.sum("trips").alias("trips"))
    return matched.join(totals, "datasource").select("datasource", "other", "trips", "matched")
