"""Where trips start and end: map tiles for every zoom level, and places that stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from routelake.functions.spatial import grid_index, parse_point, valid_point


def map_tile_counts(trips: DataFrame, max_zoom: int = 14) -> DataFrame:
    """Trip starts and ends per Web Mercator tile at each zoom level from 0 to ``max_zoom``.

    Points are counted per tile of the finest level; coarser tiles add those up,
    since halving a tile's indexes gives the tile around it. Points at 180 degrees
    or beyond 85 degrees of latitude have no tile.
    """
    ends = F.explode(F.array(*[F.struct(parse_point(f"{end}_coord").alias("point"), F.lit(int(end == "origin")).alias("start"))
                               for end in ("origin", "destination")]))
    points = trips.select(ends.alias("end")).select("end.point.*", "end.start")
    tiles = float(1 << max_zoom)
    north = F.asinh(F.tan(F.radians("lat"))) / F.pi()
    finest = (points.where("lon >= -180 AND lon < 180 AND lat BETWEEN -85 AND 85")
              .groupBy(F.floor(tiles * (F.col("lon") + 180) / 360).cast("bigint").alias("x"),
                       F.floor(tiles * (1 - north) / 2).cast("bigint").alias("y"))
              .agg(F.sum("start").alias("starts"), F.sum(1 - F.col("start")).alias("ends")))
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    halved = {axis: F.expr(f"shiftright({axis}, {max_zoom} - zoom)") for axis in ("x", "y")}
    return (levels.withColumns(halved).groupBy("zoom", "x", "y")
            .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")))


def departure_hot_spots(trips: DataFrame, cell: float = 1 / 64, least_score: float = 2.576) -> DataFrame:
    """Grid cells whose surroundings see significantly more departures than chance explains (the Getis-Ord statistic).

    A cell and its up to eight neighbours with trips are set against the mean
    and spread of all cells with trips; the default score leaves a chance of 1 in 200.
    Every cell sends its count to its neighbours, so no cell searches for them.
    """
    origin = F.col("origin")
    cells = (trips.select(parse_point("origin_coord").alias("origin")).where(valid_point("origin"))
             .groupBy(grid_index(origin["lon"], cell).alias("x"), grid_index(origin["lat"], cell).alias("y"))
             .agg(F.count(F.lit(1)).alias("trips")))
    n, mean, spread = (cells.agg(found).scalar() for found in (F.count(F.lit(1)), F.avg("trips"), F.stddev_pop("trips")))
    steps = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]))
    around = (cells.withColumn("step", steps)
              .groupBy((F.col("x") + F.col("step.dx")).alias("x"), (F.col("y") + F.col("step.dy")).alias("y"))
              .agg(F.count(F.lit(1)).alias("k"), F.sum("trips").alias("total"),
                   F.max(F.when(F.expr("step.dx = 0 AND step.dy = 0"), F.col("trips"))).alias("trips"))
              .where("trips IS NOT NULL"))
    k = F.col("k").cast("double")
    chance = spread * F.sqrt(F.try_divide(n * k - k * k, n - 1))
    scored = around.withColumn("score", F.try_divide(F.col("total") - k * mean, chance))
    return scored.where(F.col("score") >= least_score).select("x", "y", "trips", "score")
