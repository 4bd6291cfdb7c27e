"""Trips as a network of places: hubs that it leads to, and where a trip that just started will end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from routelake.functions.spatial import grid_index, parse_point, valid_point
from routelake.functions.temporal import minute_of_day
from routelake.operators.relational import top_n_per_group
from routelake.plans.trips import TS, with_time
from routelake.session import cut_lineage, drop_run_dir, new_run_dir

# Steps of the network score that one job takes before its result is written.
STEPS_A_JOB = 6


def _cell(point: str, cell: float) -> Column:
    return F.struct(grid_index(F.col(point)["lon"], cell).alias("x"), grid_index(F.col(point)["lat"], cell).alias("y"))


def _with_points(trips: DataFrame) -> DataFrame:
    return (trips.withColumn("origin", parse_point("origin_coord")).withColumn("destination", parse_point("destination_coord"))
            .where(valid_point("origin") & valid_point("destination")))


def central_places(trips: DataFrame, cell: float = 1 / 64, follow: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """Grid cells with the trips that end there and how strongly the whole network leads to them.

    The score is the share of time that a traveller spends in a place who mostly (``follow``)
    takes one of the trips that start where they are, and otherwise, or where
    none starts, goes on from any place. Scores add up to 1.

    Trips are first counted per pair of places. Weights start equal; in each step
    every place gets 1 and hands on its weight along its trips. Only sums per
    place are shuffled. The steps end when no place's weight changes by more than
    ``tolerance`` of itself. Going on from any place adds the same to all, so dividing
    the weights by their sum gives the scores.
    """
    spark = trips.sparkSession
    folder = new_run_dir(spark, "network")
    (_with_points(trips).groupBy(_cell("origin", cell).alias("start"), _cell("destination", cell).alias("end"))
     .agg(F.count(F.lit(1)).alias("trips")).write.parquet(f"{folder}/flows"))
    flows = spark.read.parquet(f"{folder}/flows")
    departures = flows.groupBy("start").agg(F.sum("trips").alias("departures"))
    (flows.join(departures, "start").select(F.col("start").alias("place"), "end", (follow * F.col("trips") / F.col("departures")).alias("share"))
     .write.parquet(f"{folder}/shares"))
    shares = spark.read.parquet(f"{folder}/shares")
    ends = F.explode(F.array(F.struct(F.col("start").alias("place"), F.lit(0).alias("trips")), F.struct(F.col("end").alias("place"), "trips")))
    places = cut_lineage(flows.select(ends.alias("at")).groupBy("at.place").agg(F.sum("at.trips").alias("arrivals")))
    given = places.select("place", F.lit(1.0).alias("weight"))
    weights, job, change = places.select("place", F.lit(1 / (1 - follow)).alias("weight")), 0, 1.0
    while change > tolerance:
        for _ in range(STEPS_A_JOB):
            before = weights
            handed = shares.join(weights, "place").select(F.col("end").alias("place"), (F.col("weight") * F.col("share")).alias("weight"))
            weights = handed.unionByName(given).groupBy("place").agg(F.sum("weight").alias("weight"))
        path = f"{folder}/weights-{job}"
        weights.join(before.withColumnRenamed("weight", "before"), "place").write.parquet(path)
        weights, job = spark.read.parquet(path), job + 1
        change = weights.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.col("weight"))).first()[0] or 0.0
        weights = weights.drop("before")
    total = weights.agg(F.sum("weight")).first()[0]
    scored = cut_lineage(places.join(weights, "place").select("place.x", "place.y", "arrivals", (F.col("weight") / F.lit(total)).alias("score")))
    drop_run_dir(spark, folder)
    return scored


# What is known when a trip starts, from the least telling to the most.
CONTEXTS = {"by_region": ["region"], "by_cell": ["origin_cell"], "by_stop": ["origin"], "by_departure": ["origin", "minute"]}


def _guessed(trips: DataFrame, earlier: DataFrame) -> DataFrame:
    """``trips`` with the most frequent earlier destination in each context: (end, hits, of) or null."""
    for name, keys in CONTEXTS.items():
        counted = earlier.groupBy(*keys, "end").agg(F.count(F.lit(1)).alias("hits"))
        total = earlier.groupBy(*keys).agg(F.count(F.lit(1)).alias("of"))
        best = top_n_per_group(counted, keys, [F.desc("hits"), F.col("end")], 1)
        held = [F.col(key).alias(f"_{key}") for key in keys]
        best, total = best.select(*held, "end", "hits"), total.select(*[F.col(key).alias(f"_of_{key}") for key in keys], "of")
        best = best.join(total, [F.col(f"_{key}").eqNullSafe(F.col(f"_of_{key}")) for key in keys])
        best = best.select(*[f"_{key}" for key in keys], F.struct("end", "hits", "of").alias(name))
        trips = trips.join(best, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys], "left").drop(*[f"_{key}" for key in keys])
    return trips


def _support(name: str) -> Column:
    """How well a context's guess is founded, in steps: its hits by powers of two (16 or more alike), their share by tenths."""
    hits = F.col(name)["hits"]
    return F.struct(F.least(F.floor(F.log2(hits)), F.lit(4)).alias("hits"), F.floor(10 * hits / F.col(name)["of"]).alias("share"))


def predict_destinations(trips: DataFrame, first_day: dt.date, cell: float = 1 / 64, trial_days: int = 28) -> DataFrame:
    """Trips from ``first_day`` on with the grid cell where they ended and the one guessed from earlier trips.

    A guess is the most frequent earlier destination from the same stop at the same minute of
    the day, from the same stop, from the same cell, or from the same region. Which of them to trust
    is learned by guessing the last ``trial_days`` before ``first_day`` from the days before those: guesses are
    grouped by context, hits and share of hits, and a trip takes the guess whose group was right most often, less
    twice the error of that rate. Where the trial tells nothing, the cell's guess stands. Trips without a time or a valid point are left out.
    """
    first, trial = F.lit(first_day), F.lit(first_day - dt.timedelta(days=trial_days))
    known = cut_lineage(_with_points(with_time(trips)).where(F.col(TS).isNotNull())
                        .select("region", "datasource", "origin", F.col(TS).alias("datetime"), _cell("origin", cell).alias("origin_cell"),
                                minute_of_day(TS).alias("minute"), _cell("destination", cell).alias("end")))
    earlier, day = known.where(F.col("datetime") < first), F.to_date("datetime")
    tried = _guessed(earlier.where(day >= trial), earlier.where(day < trial))
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("context"), _support(name).alias("support"), (F.col(name)["end"] == F.col("end")).alias("right"))
                               for name in CONTEXTS]))
    rate = F.avg(F.col("tried.right").cast("double"))
    # At most 5 steps of hits by 11 of shares for each context.
    trust = (tried.select(each.alias("tried")).where("tried.right IS NOT NULL").groupBy("tried.context", "tried.support")
             .agg((rate - 2 * F.sqrt((rate * (1 - rate) + 1 / F.count(F.lit(1))) / F.count(F.lit(1)))).alias("trust")))
    trust = cut_lineage(trust)
    guessed = _guessed(known.where(F.col("datetime") >= first), earlier)
    for name in CONTEXTS:
        own = trust.where(F.col("context") == name).select(F.col("support").alias("_support"), F.col("trust").alias(f"_{name}"))
        guessed = guessed.join(F.broadcast(own), _support(name) == F.col("_support"), "left").drop("_support")
    untried = {"by_region": -3.0, "by_cell": -1.5, "by_stop": -2.0, "by_departure": -2.5}
    options = [F.when(F.col(name).isNotNull(), F.struct(F.coalesce(f"_{name}", F.lit(untried[name])).alias("trust"), F.col(name)["end"].alias("end")))
               for name in CONTEXTS]
    return (guessed.withColumn("guess", F.greatest(*options)["end"])
            .select("region", "datasource", "origin", "datetime", F.col("end.x").alias("dest_x"), F.col("end.y").alias("dest_y"),
                    F.col("guess.x").alias("guess_x"), F.col("guess.y").alias("guess_y")))
