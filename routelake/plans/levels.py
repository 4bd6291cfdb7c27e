"""Lasting changes in the level of weekly trips."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from routelake.functions.temporal import week_start
from routelake.plans.trips import TS, with_time


def period_starts(levels: np.ndarray, penalty: float) -> list[int]:
    """Starts of the consecutive periods with the least sum of squared distances to their means plus ``penalty`` each."""
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (levels, levels ** 2))
    best, starts = [0.0], []
    for end in range(1, len(levels) + 1):
        first = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - first)
        costs = np.array(best) + spread + penalty
        starts.append(int(costs.argmin()))
        best.append(float(costs.min()))
    found, end = [], len(levels)
    while end:
        end = starts[end - 1]
        found.append(end)
    return found[::-1]


def region_level_shifts(trips: DataFrame, first: dt.date, weeks: int, penalty: float = 7.0) -> DataFrame:
    """Periods in which each region's weekly trips kept one level, over ``weeks`` weeks from the Monday ``first``.

    Counts are put on a scale where their chance variation is 1 whatever their size
    (twice the square root), so one penalty suits small and large regions.
    Trips are counted per region and week first; a region is one row of ``weeks`` numbers after that.
    """
    week = F.floor(F.datediff(week_start(TS), F.lit(first)) / 7).cast("int")
    counts = (with_time(trips).groupBy("region", week.alias("week")).agg(F.count(F.lit(1)).alias("trips"))
              .where(F.col("week").between(0, weeks - 1)))
    known = F.map_from_entries(F.collect_list(F.struct("week", "trips")))
    every = F.sequence(F.lit(0), F.lit(weeks - 1))
    series = (counts.groupBy("region").agg(known.alias("known"))
              .select("region", F.transform(every, lambda n: F.coalesce(F.try_element_at("known", n), F.lit(0))).alias("trips")))

    @F.pandas_udf("array<int>")
    def starts_of(trips: pd.Series) -> pd.Series:
        return trips.map(lambda own: period_starts(2 * np.sqrt(np.asarray(own, float) + 0.375), penalty))

    periods = (series.withColumn("starts", starts_of("trips"))
               .select("region", "trips", F.posexplode("starts").alias("n", "start"),
                       F.col("starts").alias("starts"))
               .withColumn("end", F.coalesce(F.get("starts", F.col("n") + 1), F.lit(weeks))))
    own = F.slice("trips", F.col("start") + 1, F.col("end") - F.col("start"))
    total = F.aggregate(own, F.lit(0).cast("bigint"), lambda total, n: total + n)
    return periods.select("region", F.date_add(F.lit(first), F.col("start") * 7).alias("first_week"),
                          F.date_add(F.lit(first), F.col("end") * 7 - 7).alias("last_week"),
                          (total / (F.col("end") - F.col("start"))).alias("avg_trips"))
