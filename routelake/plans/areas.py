"""Spatial questions: trips whose origin lies in named boxes and polygons.

Areas come from an ``areas`` table (box bounds or a one-ring polygon). Boxes
keep their boundary; polygons keep only points strictly inside. Invalid
areas are skipped. Only the origin is tested, except in the area flow matrix,
which matches both ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from routelake.functions.spatial import parse_point
from routelake.functions.temporal import parse_trip_time, time_of_day, week_start
from routelake.operators.spatial_join import (DEFAULT_CELL, area_shapes, match_areas, within_box,
                                              within_polygon)
from routelake.schemas import LANDING_FIELDS


def _origins(trips: DataFrame) -> DataFrame:
    return trips.withColumn("_origin", parse_point("origin_coord"))


def trips_in_areas(trips: DataFrame, areas: DataFrame, kind: str | None = None,
                   cell: float = DEFAULT_CELL) -> DataFrame:
    """Trips paired with every valid area (optionally of one kind) holding their origin."""
    shapes = area_shapes(areas)
    if kind:
        shapes = shapes.where(F.col("kind") == kind)
    return match_areas(_origins(trips), "_origin", shapes, cell)


def trips_in_area(trips: DataFrame, areas: DataFrame, area_id: int) -> DataFrame:
    """Trips starting inside one area, repeats kept, columns unchanged; empty for an invalid area."""
    one = areas.where(F.col("area_id") == F.lit(area_id))
    return trips_in_areas(trips, one).select(*LANDING_FIELDS)


def area_trip_counts(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Trips per valid area, 0 for an area with none."""
    counts = trips_in_areas(trips, areas).groupBy("area_id").agg(F.count(F.lit(1)).alias("trips"))
    return (area_shapes(areas).select("area_id").join(counts, "area_id", "left")
            .select("area_id", F.coalesce("trips", F.lit(0)).alias("trips")))


def _weekly_in(trips: DataFrame, areas: DataFrame, kind: str) -> DataFrame:
    matched = trips_in_areas(trips, areas, kind)
    week = week_start(parse_trip_time("datetime")).alias("week")
    return matched.groupBy("area_id", week).agg(F.count(F.lit(1)).alias("trips"))


def weekly_counts_in_bbox(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Trips per box area and week (Monday; NULL for trips without time)."""
    return _weekly_in(trips, areas, "box")


def weekly_counts_in_polygon(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Trips strictly inside each polygon area per week."""
    return _weekly_in(trips, areas, "polygon")


def area_weekly_avg(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Weekly average trips (with a datasource) starting in each area.

    The divisor counts distinct week starts over all trips, unfiltered, a
    missing time counting as one week.
    """
    weeks = (trips.select(week_start(parse_trip_time("datetime")).alias("w")).distinct()
             .agg(F.count(F.lit(1))).scalar())
    totals = trips_in_areas(trips, areas).groupBy("area_id").agg(F.count("datasource").alias("total_trips"))
    return (area_shapes(areas).select("area_id").join(totals, "area_id", "left")
            .select("area_id", F.coalesce("total_trips", F.lit(0)).alias("total_trips"),
                    weeks.alias("weeks"))
            .withColumn("avg_trips", F.try_divide(F.col("total_trips").cast("double"),
                                                  F.col("weeks").cast("double"))))


def area_route_counts(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Route counts inside each area: trips with a datasource per area, raw route text and minute of day.

    A trip counts for every valid area holding its parsed origin; route
    texts are compared exactly, as in the regional route counts.
    """
    matched = trips_in_areas(trips, areas)
    return (matched.groupBy("area_id", "origin_coord", "destination_coord",
                            time_of_day(parse_trip_time("datetime")).alias("time_of_day"))
            .agg(F.count("datasource").alias("trips")))


def area_source_counts(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Trips per valid area and datasource (NULL a group)."""
    return (trips_in_areas(trips, areas).groupBy("area_id", "datasource")
            .agg(F.count(F.lit(1)).alias("trips")))


def weekly_bbox_bodies(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Per valid box area, the API response body ``{"results": [{"week", "average"}, ...]}``.

    Rows run by week with NULL first; ``average`` holds the weekly count. A
    box with no trips gets an empty list. Each list holds one entry per week,
    so it is bounded by the calendar, not by the data.
    """
    weekly = weekly_counts_in_bbox(trips, areas)
    entry = F.struct(F.date_format("week", "yyyy-MM-dd").alias("week"), F.col("trips").alias("average"))
    lists = weekly.groupBy("area_id").agg(F.sort_array(F.collect_list(entry)).alias("results"))
    boxes = area_shapes(areas).where(F.col("kind") == "box").select("area_id")
    empty = F.array().cast("array<struct<week:string,average:bigint>>")
    body = F.to_json(F.struct(F.coalesce("results", empty).alias("results")), {"ignoreNullFields": "false"})
    return boxes.join(lists, "area_id", "left").select("area_id", body.alias("body"))


def area_flows(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Origin-destination flows between named areas.

    One row per (origin area, destination area) pair with at least one trip
    whose parsed origin lies in the first and parsed destination in the
    second (the same area may be both): trips counts them all, sourced_trips
    those with a datasource. Both ends go through the grid-cell join, so the
    matrix costs two broadcast joins, not a trip x area x area product.
    """
    shapes = area_shapes(areas)
    with_points = _origins(trips).withColumn("_destination", parse_point("destination_coord"))
    by_origin = (match_areas(with_points, "_origin", shapes)
                 .withColumnRenamed("area_id", "origin_area"))
    both = match_areas(by_origin, "_destination", shapes).withColumnRenamed("area_id", "destination_area")
    return (both.groupBy("origin_area", "destination_area")
            .agg(F.count(F.lit(1)).alias("trips"), F.count("datasource").alias("sourced_trips")))


def weekly_avg_in(trips: DataFrame, bbox: tuple | None = None, polygon: str | None = None,
                  region: str | None = None) -> DataFrame:
    """One weekly average for exactly one area: a literal box, a one-ring polygon or a region name.

    total_trips counts trips with a datasource in the area; weeks counts
    distinct week starts over all trips, unfiltered (a missing time counting
    once), so the region form equals the ISO-keyed regional weekly average.
    """
    given = [a is not None for a in (bbox, polygon, region)]
    if sum(given) != 1:
        raise ValueError("pass exactly one of bbox, polygon or region")
    weeks = (trips.select(week_start(parse_trip_time("datetime")).alias("w")).distinct()
             .agg(F.count(F.lit(1))).scalar())
    if region is not None:
        inside = trips.where(F.col("region") == F.lit(region))
    else:
        points = _origins(trips)
        inside = (within_box(points, "_origin", *bbox) if bbox is not None
                  else within_polygon(points, "_origin", polygon))
    return (inside.agg(F.count("datasource").alias("total_trips"))
            .select("total_trips", weeks.alias("weeks"),
                    F.try_divide(F.col("total_trips").cast("double"), weeks.cast("double")).alias("avg_trips")))


def area_hourly_profile(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Trips per valid area and wall-clock hour of day (trips without a time left out)."""
    timed = trips.withColumn("hour", F.hour(parse_trip_time("datetime"))).where(F.col("hour").isNotNull())
    return trips_in_areas(timed, areas).groupBy("area_id", "hour").agg(F.count(F.lit(1)).alias("trips"))
