"""Questions answered from trips (first deliveries of the landing rows).

Every function takes the trips DataFrame (landing columns, all text) and
returns a lazy DataFrame. Keys compare text exactly: case and spaces matter,
and NULL keys form their own groups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import TimestampNTZType

from routelake.functions.spatial import great_circle_km, grid_index, parse_point, valid_point
from routelake.functions.temporal import (calendar_year, hour_of_day, iso_week, iso_year,
                                          minute_of_day, parse_trip_time, time_of_day, to_minute,
                                          trip_date, utc_date, week_start)
from routelake.functions.text import normalize_label
from routelake.operators.clustering import FEATURES, assign_clusters, fit_trip_clusters, with_trip_features
from routelake.operators.components import grid_components
from routelake.operators.quality import (TRIP_RULE_NAMES, failed_rules, require_rows,
                                         split_trips, trip_checks, trip_rules)
from routelake.operators.relational import (count_distinct_tuples, preview,
                                            rank_all, top_k_by_count, top_n_per_group, top_with_ties)
from routelake.operators.sketches import frequent_items
from routelake.schemas import LANDING_FIELDS, TRIP_FIELDS
from routelake.session import cut_lineage
from routelake.sources.landing import first_deliveries

TS = "_ts"


def with_time(trips: DataFrame) -> DataFrame:
    """Trips with their wall-clock time in ``_ts``: parsed from text, or taken as typed (bronze, silver)."""
    if isinstance(trips.schema["datetime"].dataType, TimestampNTZType):
        return trips.withColumn(TS, F.col("datetime"))
    return trips.withColumn(TS, parse_trip_time("datetime"))


def _week_keys(week_key: str):
    if week_key == "calendar":
        return calendar_year(TS).alias("year"), iso_week(TS).alias("week")
    if week_key == "iso":
        return iso_year(TS).alias("year"), iso_week(TS).alias("week")
    raise ValueError("week_key is 'calendar' or 'iso'")


def route_counts(trips: DataFrame) -> DataFrame:
    """Trips per region, raw origin and destination text and minute of day.

    Counts rows with a datasource, so a group can show 0; the sum equals the
    number of trips with a datasource.
    """
    return (with_time(trips)
            .groupBy("region", "origin_coord", "destination_coord", time_of_day(TS).alias("time_of_day"))
            .agg(F.count("datasource").alias("trips")))


def weekly_region_counts(trips: DataFrame, week_key: str = "calendar") -> DataFrame:
    """Trips with a datasource per region and (year, ISO week); calendar year by default."""
    year, week = _week_keys(week_key)
    return (with_time(trips).groupBy("region", year, week)
            .agg(F.count("datasource").alias("trips")))


def shared_week_count(weekly: DataFrame) -> Column:
    """Number of distinct (year, week) keys of a per-region weekly table, as a scalar subquery.

    The count reads the weekly sums (never negative, never NULL), so the
    subquery keeps the same aggregate as the main branch and Spark reuses its
    shuffle instead of scanning the trips a second time.
    """
    per_week = weekly.groupBy("year", "week").agg(F.sum("trips").alias("_t"))
    return per_week.agg(F.count(F.when(F.col("_t") >= 0, F.lit(1)))).scalar()


def region_weekly_avg(trips: DataFrame, week_key: str = "calendar") -> DataFrame:
    """Weekly average trips per region over the weeks seen in any region.

    The divisor is global: distinct (year, week) keys over all trips, trips
    without a time adding one key. It is not the mean of a region's own
    weekly counts. The per-week table is small, so the divisor is a scalar
    subquery over it.
    """
    weekly = weekly_region_counts(trips, week_key)
    weeks = shared_week_count(weekly)
    return (weekly.groupBy("region").agg(F.sum("trips").alias("total_trips"))
            .select("region", "total_trips",
                    F.try_divide(F.col("total_trips").cast("double"), weeks.cast("double")).alias("avg_trips")))


def region_weekly_avg_by_source(trips: DataFrame) -> DataFrame:
    """Weekly average trips per region and datasource, over the weeks seen anywhere.

    Same divisor as :func:`region_weekly_avg` (distinct calendar-year and ISO
    week keys over all trips, a missing time adding one), so the averages of
    a region's sources add up to the region's average once NULL sources are
    included as their own group.
    """
    timed = with_time(trips)
    weekly = timed.groupBy("region", calendar_year(TS).alias("year"), iso_week(TS).alias("week"),
                           "datasource").agg(F.count(F.lit(1)).alias("trips"))
    weeks = weekly.groupBy("year", "week").agg(F.sum("trips").alias("_t"))
    divisor = weeks.agg(F.count(F.when(F.col("_t") >= 0, F.lit(1)))).scalar()
    return (weekly.groupBy("region", "datasource").agg(F.sum("trips").alias("total_trips"))
            .select("region", "datasource", "total_trips",
                    F.try_divide(F.col("total_trips").cast("double"), divisor.cast("double")).alias("avg_trips")))


def active_weeks(trips: DataFrame) -> DataFrame:
    """Distinct (calendar year, ISO week) pairs with trips; the NULL pair counts once."""
    return count_distinct_tuples(with_time(trips).select(calendar_year(TS).alias("y"), iso_week(TS).alias("w")),
                                 ["y", "w"], "weeks")


def region_sources(trips: DataFrame) -> DataFrame:
    """Distinct (region, datasource) pairs among trips, NULLs kept."""
    return trips.select("region", "datasource").distinct()


def source_activity(trips: DataFrame) -> DataFrame:
    """Trips and latest trip minute per (region, datasource)."""
    return (with_time(trips).groupBy("region", "datasource")
            .agg(F.count(F.lit(1)).alias("trips"), F.max(TS).alias("_latest"))
            .select("region", "datasource", "trips", to_minute("_latest").alias("latest_datetime")))


def source_rank(trips: DataFrame) -> DataFrame:
    """All (region, datasource) pairs ranked by trips, then recency (NULL first); ties share (1, 1, 3)."""
    return rank_all(source_activity(trips), [("trips", "desc"), ("latest_datetime", "desc_nulls_first")])


def top_regions(trips: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` regions with most trips; ties by region ascending, NULL last."""
    return top_k_by_count(trips, "region", k, "trips")


def _in_top_regions(trips: DataFrame, k: int) -> DataFrame:
    # At most k keys: a broadcast with a fixed size bound. A NULL region can
    # take a slot and then matches no row.
    top = F.broadcast(top_regions(trips, k).select("region"))
    return with_time(trips).join(top, "region", "left_semi")


def dominant_source(trips: DataFrame, k: int = 2) -> DataFrame:
    """In the k busiest regions, the (region, datasource) pair with most trips.

    Recency (latest minute, NULL first) breaks count ties; a full tie keeps
    every tied pair.
    """
    pairs = (_in_top_regions(trips, k).groupBy("region", "datasource")
             .agg(F.count(F.lit(1)).alias("n"), F.max(TS).alias("_latest"))
             .withColumn("latest_datetime", to_minute("_latest")))
    return (top_with_ties(pairs, [("n", "desc"), ("latest_datetime", "desc_nulls_first")])
            .select("region", "datasource", "latest_datetime"))


def latest_source(trips: DataFrame, k: int = 2) -> DataFrame:
    """For each of the k busiest regions, the datasource(s) seen most recently (to the minute)."""
    pairs = (_in_top_regions(trips, k).groupBy("region", "datasource")
             .agg(F.max(TS).alias("_latest"))
             .withColumn("latest_datetime", to_minute("_latest")))
    best = F.max("latest_datetime").over(Window.partitionBy("region"))
    return (pairs.withColumn("_best", best)
            .where(F.col("latest_datetime").eqNullSafe(F.col("_best")))
            .select("region", "datasource", "latest_datetime"))


def regions_for_source(trips: DataFrame, source: str) -> DataFrame:
    """Distinct regions with a trip whose datasource equals ``source`` exactly."""
    return trips.where(F.col("datasource") == F.lit(source)).select("region").distinct()


def similar_trips(trips: DataFrame, cell: float = 0.25, bucket_minutes: int = 60) -> DataFrame:
    """Trips with a datasource per region, origin cell, destination cell and time bucket."""
    o, d = parse_point("origin_coord"), parse_point("destination_coord")
    parsed = with_time(trips).withColumn("_o", o).withColumn("_d", d).where(
        F.col("_o").isNotNull() & F.col("_d").isNotNull())
    return (parsed.groupBy(
        "region",
        grid_index(F.col("_o")["lon"], cell).alias("origin_x"),
        grid_index(F.col("_o")["lat"], cell).alias("origin_y"),
        grid_index(F.col("_d")["lon"], cell).alias("dest_x"),
        grid_index(F.col("_d")["lat"], cell).alias("dest_y"),
        F.floor(minute_of_day(TS) / bucket_minutes).cast("int").alias("time_bucket"))
        .agg(F.count("datasource").alias("trips")))


def similar_route_components(trips: DataFrame, cell: float = 0.25) -> DataFrame:
    """Transitive groups of grid routes: same region and hour, every cell index within one.

    One row per component: region, hour, its smallest member (ox, oy, dx,
    dy), its node count and the trips in its nodes.
    """
    o, d = parse_point("origin_coord"), parse_point("destination_coord")
    usable = (with_time(trips).withColumn("_o", o).withColumn("_d", d)
              .where(F.col("_o").isNotNull() & F.col("_d").isNotNull() & F.col(TS).isNotNull()))
    nodes = (usable.groupBy(
        "region", hour_of_day(TS).alias("hour"),
        grid_index(F.col("_o")["lon"], cell).alias("ox"), grid_index(F.col("_o")["lat"], cell).alias("oy"),
        grid_index(F.col("_d")["lon"], cell).alias("dx"), grid_index(F.col("_d")["lat"], cell).alias("dy"))
        .agg(F.count(F.lit(1)).alias("trips")))
    nodes = cut_lineage(nodes)
    group, coords = ["region", "hour"], ["ox", "oy", "dx", "dy"]
    labels = grid_components(nodes.select(*group, *coords), group, coords)
    keyed = nodes.select(*[F.col(g).alias(f"m_{g}") for g in group], F.struct(*coords).alias("m_node"), "trips")
    cond = [F.col(f"m_{g}").eqNullSafe(F.col(g)) for g in group] + [F.col("m_node") == F.col("node")]
    members = keyed.join(labels, cond).select(*group, "label", "trips")
    return (members.groupBy(*group, "label")
            .agg(F.count(F.lit(1)).alias("nodes"), F.sum("trips").alias("trips"))
            .select(*group, *[F.col("label")[c].alias(c) for c in coords], "nodes", "trips"))


def trip_clusters(trips: DataFrame, k: int = 64, seed: int = 7) -> DataFrame:
    """Every trip with one of ``k`` k-means clusters of similar origin, destination and time of day.

    Features are origin and destination degrees and the minute of day on a
    circle (see :mod:`routelake.operators.clustering`). Trips without two valid
    points and a valid time get cluster -1, and so do all when none has them.
    The feature columns alone are checkpointed, and the fit reads those.
    """
    parsed = (with_time(trips).withColumn("_o", parse_point("origin_coord")).withColumn("_d", parse_point("destination_coord"))
              .withColumn("_m", minute_of_day(TS)))
    prepared = parsed.withColumns({name: F.when(valid_point(name), F.col(name)) for name in ("_o", "_d")})
    features = with_trip_features(prepared, "_o", "_d", "_m")
    # Incomplete rows are dropped after the checkpoint: a filter before it would parse the texts again for each feature.
    fitted = cut_lineage(features.select(*FEATURES)).dropna()
    if fitted.isEmpty():
        return trips.select(*LANDING_FIELDS, F.lit(-1).alias("cluster"))
    model = fit_trip_clusters(fitted, k, seed=seed)
    return assign_clusters(features, model).select(*LANDING_FIELDS, F.col("cluster").cast("int"))


def region_hourly_profile(trips: DataFrame) -> DataFrame:
    """Trips per region and wall-clock hour of day (trips without a time left out)."""
    return (with_time(trips).where(F.col(TS).isNotNull())
            .groupBy("region", hour_of_day(TS).alias("hour")).agg(F.count(F.lit(1)).alias("trips")))


def daily_region_counts(trips: DataFrame) -> DataFrame:
    """Trips per region and calendar day of the trip (trips without a time left out)."""
    return (with_time(trips).where(F.col(TS).isNotNull())
            .groupBy("region", trip_date(TS).alias("day")).agg(F.count(F.lit(1)).alias("trips")))


def weekday_means(daily: DataFrame, first_day: dt.date, days: int, windows: Sequence[int]) -> DataFrame:
    """Trips per region and day of a period, beside the region's mean for that weekday over the weeks before it.

    ``daily`` has region, day and trips. There is one column ``over_<n>`` for
    each window of n weeks. Regions without trips before the period are left
    out; days without trips count as 0.
    """
    start = F.lit(first_day)
    period = F.sequence(start, F.lit(first_day + dt.timedelta(days=days - 1)))
    before = daily.where(F.col("day") < start)
    known = before.select("region").distinct().select("region", F.explode(period).alias("day"), F.lit(True).alias("known"))
    past = before.select("region", F.explode(F.filter(period, lambda d: F.weekday(d) == F.weekday("day"))).alias("ahead"),
                         F.col("trips").alias("past"), F.ceil(F.datediff(start, "day") / 7).alias("weeks_ago"))
    actual = daily.where(F.array_contains(period, F.col("day")))
    rows = (known.unionByName(past.withColumnRenamed("ahead", "day"), allowMissingColumns=True)
            .unionByName(actual, allowMissingColumns=True))
    means = [(F.coalesce(F.sum(F.when(F.col("weeks_ago") <= n, F.col("past"))), F.lit(0)) / n).alias(f"over_{n}") for n in windows]
    return (rows.groupBy("region", "day")
            .agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"), *means, F.max("known").alias("known"))
            .where("known").drop("known"))


def forecast_region_trips(trips: DataFrame, first_day: dt.date, days: int = 28,
                          windows: Sequence[int] = (1, 2, 3, 4, 6, 8, 13, 26)) -> DataFrame:
    """Forecast of each region's daily trips for ``days`` days from ``first_day``, beside what happened.

    The forecast is the region's mean for the weekday over the last weeks. How
    many weeks is learned by forecasting the ``days`` days before ``first_day``
    from those before them and taking the window with the smallest squared
    error. Trips from ``first_day`` on change no forecast.
    """
    daily = cut_lineage(daily_region_counts(trips))
    earlier = daily.where(F.col("day") < F.lit(first_day))
    tried = weekday_means(earlier, first_day - dt.timedelta(days=days), days, windows)
    errors = tried.agg(*[F.sum(F.pow(F.col("trips") - F.col(f"over_{n}"), 2)) for n in windows]).first()
    best = min(zip(errors, windows))[1] if errors[0] is not None else windows[0]
    return weekday_means(daily, first_day, days, [best]).withColumnRenamed(f"over_{best}", "predicted")


def trip_distances(trips: DataFrame) -> DataFrame:
    """Trips with two valid points per region and datasource, and their straight-line kilometres."""
    points = trips.select("region", "datasource", parse_point("origin_coord").alias("origin"),
                          parse_point("destination_coord").alias("destination"))
    return (points.where(valid_point("origin") & valid_point("destination")).groupBy("region", "datasource")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum(great_circle_km("origin", "destination")).alias("total_km"))
            .withColumn("avg_km", F.col("total_km") / F.col("trips")))


def _weekly(trips: DataFrame) -> DataFrame:
    return with_time(trips).where(F.col(TS).isNotNull()).withColumn("week_start", week_start(TS))


def source_weekly_share(trips: DataFrame) -> DataFrame:
    """Each datasource's share of its region's trips per week (shares of a week sum to 1)."""
    counts = _weekly(trips).groupBy("region", "week_start", "datasource").agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy("region", "week_start"))
    return counts.withColumn("share", F.col("trips") / total)


def region_week_over_week(trips: DataFrame) -> DataFrame:
    """Weekly trips per region beside the count of the week 7 days earlier (0 if none)."""
    weekly = _weekly(trips).groupBy("region", "week_start").agg(F.count(F.lit(1)).alias("trips"))
    prev = weekly.select(F.col("region").alias("_p_region"),
                         F.date_add("week_start", 7).alias("_p_week"), F.col("trips").alias("_p_trips"))
    cond = [weekly["region"].eqNullSafe(prev["_p_region"]), weekly["week_start"] == prev["_p_week"]]
    return (weekly.join(prev, cond, "left")
            .select("region", "week_start", "trips",
                    F.coalesce("_p_trips", F.lit(0)).alias("prev_trips"))
            .withColumn("change", F.col("trips") - F.col("prev_trips")))


def route_growth(trips: DataFrame) -> DataFrame:
    """Weekly trips per raw-text route beside the previous week's count, to spot new or fading routes.

    One row per (origin_coord, destination_coord, week_start) with trips,
    both texts non-NULL and compared exactly; prev_trips is the route's count
    for the week starting 7 days earlier (0 if none) and change the
    difference. The previous week comes from an equi-join of the weekly
    table with itself shifted by seven days; adaptive execution splits a hot
    route's partition.
    """
    weekly = (_weekly(trips).where(F.col("origin_coord").isNotNull() & F.col("destination_coord").isNotNull())
              .groupBy("origin_coord", "destination_coord", "week_start").agg(F.count(F.lit(1)).alias("trips")))
    prev = weekly.select(F.col("origin_coord").alias("_p_o"), F.col("destination_coord").alias("_p_d"),
                         F.date_add("week_start", 7).alias("_p_week"), F.col("trips").alias("_p_trips"))
    cond = [F.col("origin_coord") == F.col("_p_o"), F.col("destination_coord") == F.col("_p_d"),
            F.col("week_start") == F.col("_p_week")]
    return (weekly.join(prev, cond, "left")
            .select("origin_coord", "destination_coord", "week_start", "trips",
                    F.coalesce("_p_trips", F.lit(0)).alias("prev_trips"))
            .withColumn("change", F.col("trips") - F.col("prev_trips")))


def region_source_switches(trips: DataFrame) -> DataFrame:
    """Per region and week, the leading datasource and whether the lead changed from the week before.

    Counts dated trips with a datasource per (region, week_start, datasource);
    the leader has most trips, ties going to the smaller datasource text.
    prev_leader is the region's leader in the week starting 7 days earlier
    (NULL if that week has none) and switched is true when both exist and
    differ. The leader per week comes from a per-group top-1, which Spark
    limits before the shuffle.
    """
    counts = (_weekly(trips).where(F.col("datasource").isNotNull())
              .groupBy("region", "week_start", "datasource").agg(F.count(F.lit(1)).alias("leader_trips")))
    leaders = (top_n_per_group(counts, ["region", "week_start"], [F.desc("leader_trips"), F.asc("datasource")], 1)
               .select("region", "week_start", F.col("datasource").alias("leader"), "leader_trips"))
    prev = leaders.select(F.col("region").alias("_p_region"), F.date_add("week_start", 7).alias("_p_week"),
                          F.col("leader").alias("prev_leader"))
    cond = [F.col("region").eqNullSafe(F.col("_p_region")), F.col("week_start") == F.col("_p_week")]
    return (leaders.join(prev, cond, "left")
            .select("region", "week_start", "leader", "leader_trips", "prev_leader",
                    F.coalesce(F.col("leader") != F.col("prev_leader"), F.lit(False)).alias("switched")))


def region_weekly_distinct_sources(trips: DataFrame) -> DataFrame:
    """Distinct non-NULL datasource texts per region and week start."""
    return (_weekly(trips).groupBy("region", "week_start")
            .agg(F.countDistinct("datasource").alias("sources")))


def region_time_span(trips: DataFrame) -> DataFrame:
    """Per region: trips, trips without a usable time, and the first and last trip time."""
    return (with_time(trips).groupBy("region")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col(TS).isNull()).alias("undated"),
                 F.min(TS).alias("first_trip"), F.max(TS).alias("last_trip")))


def _lagged(trips: DataFrame) -> DataFrame:
    return (with_time(trips).where(F.col(TS).isNotNull())
            .withColumn("lag_days", F.datediff(utc_date("landed_at"), trip_date(TS))))


def late_row_impact(trips: DataFrame, on_time_days: int = 1) -> DataFrame:
    """Per region and week, trips that arrived on time (lag <= 1 day) and late."""
    late = F.col("lag_days") > on_time_days
    return (_lagged(trips).groupBy("region", week_start(TS).alias("week_start"))
            .agg(F.count_if(~late).alias("on_time"), F.count_if(late).alias("late")))


def region_weekly_revisions(trips: DataFrame) -> DataFrame:
    """How each region's weekly trip count grew load by load, as late trips arrived.

    One row per (region, week_start, load_date) on which trips of that week
    arrived (load_date is the UTC date of landed_at): ``added`` trips that day
    and ``trips_known``, the week's count as published after that load. The
    running sum runs over rows already reduced to one per region, week and
    load date, so it is bounded by the number of loads per week.
    """
    dated = (with_time(trips).where(F.col(TS).isNotNull())
             .groupBy("region", week_start(TS).alias("week_start"), utc_date("landed_at").alias("load_date"))
             .agg(F.count(F.lit(1)).alias("added")))
    running = (Window.partitionBy("region", "week_start").orderBy("load_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return dated.withColumn("trips_known", F.sum("added").over(running))


def arrival_lag_histogram(trips: DataFrame) -> DataFrame:
    """Trips per whole-day lag between the trip date and the UTC arrival date."""
    return _lagged(trips).groupBy("lag_days").agg(F.count(F.lit(1)).alias("lines"))


def label_variants(trips: DataFrame, col: str) -> DataFrame:
    """Spellings of ``col`` that share a trimmed, lower-cased form with another spelling."""
    spellings = (trips.where(F.col(col).isNotNull())
                 .groupBy(F.col(col).alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("normalized", normalize_label("spelling")))
    shared = (spellings.groupBy("normalized").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") >= 2).select("normalized"))
    return spellings.join(shared, "normalized", "left_semi").select("normalized", "spelling", "rows")


def region_name_variants(trips: DataFrame) -> DataFrame:
    """Region spellings that differ from another only by case or outer white space."""
    return label_variants(trips, "region")


def source_label_variants(trips: DataFrame) -> DataFrame:
    """Datasource spellings that differ from another only by case or outer white space."""
    return label_variants(trips, "datasource")


def approx_distinct_routes(trips: DataFrame, log_size: int = 14) -> DataFrame:
    """Distinct (origin, destination) texts per region, by one theta sketch for each region.

    A sketch keeps at most ``2 ** log_size`` route hashes: exact up to that
    many routes, within about 1.6% beyond. Sketches merge, so a hot region is
    folded before the shuffle.
    """
    route = F.when(F.col("origin_coord").isNotNull() & F.col("destination_coord").isNotNull(),
                   F.xxhash64("origin_coord", "destination_coord"))
    sketch = F.theta_sketch_agg(route, F.lit(log_size))
    return trips.groupBy("region").agg(F.theta_sketch_estimate(sketch).cast("double").alias("approx_routes"))


def approx_departure_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile departure minute per region (values from the data)."""
    q = F.percentile_approx(minute_of_day(TS), [0.5, 0.9], accuracy)
    return (with_time(trips).where(F.col(TS).isNotNull()).groupBy("region").agg(q.alias("_q"))
            .select("region", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")))


def heavy_hitter_routes(trips: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Raw-text routes carrying at least ``support`` of all trips, counted within ``error * N`` below."""
    routes = trips.where(F.col("origin_coord").isNotNull() & F.col("destination_coord").isNotNull())
    # The share is of all trips, not only of those with both texts.
    total = trips.agg(F.count(F.lit(1))).scalar()
    # Counters are cut after every batch, which keeps the estimates as they have always been.
    return frequent_items(routes, ["origin_coord", "destination_coord"], support, error, "trips", total, fold_rows=1)


def busiest_routes_per_region(trips: DataFrame, n: int = 3) -> DataFrame:
    """The n most travelled parsed (origin, destination) pairs per region, ranked 1..n."""
    parsed = (trips.withColumn("origin", parse_point("origin_coord"))
              .withColumn("destination", parse_point("destination_coord"))
              .where(F.col("origin").isNotNull() & F.col("destination").isNotNull()))
    counts = parsed.groupBy("region", "origin", "destination").agg(F.count(F.lit(1)).alias("trips"))
    order = [F.desc("trips"), F.col("origin")["lon"], F.col("origin")["lat"],
             F.col("destination")["lon"], F.col("destination")["lat"]]
    return (top_n_per_group(counts, ["region"], order, n)
            .select("region", F.col("rank").cast("int").alias("rank"), "origin", "destination", "trips"))


def quarantine_trips(trips: DataFrame) -> DataFrame:
    """Trips failing validation, unchanged, with every failed rule name in rule order."""
    return split_trips(trips)[1]


def source_quality_report(trips: DataFrame, on_time_days: int = 1) -> DataFrame:
    """Data quality per reporting source: which app or fleet sends unusable or late trips.

    One row per datasource text (NULL a group): trips, rows failing each
    validation rule, valid trips, and dated trips that arrived more than
    ``on_time_days`` after the trip date.
    """
    checked = trip_checks(trips).withColumn(
        "_lag", F.datediff(utc_date("landed_at"), trip_date(F.col("_chk_time"))))
    rules = trip_rules()
    passes = F.lit(True)
    for _, ok in rules:
        passes = passes & F.coalesce(ok, F.lit(False))
    return checked.groupBy("datasource").agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.count_if(~F.coalesce(ok, F.lit(False))).alias(name) for name, ok in rules],
        F.count_if(passes).alias("valid"),
        F.count_if(F.col("_lag") > on_time_days).alias("late"))


def source_weekly_quality(trips: DataFrame) -> DataFrame:
    """Per datasource and week, how many trips failed validation and their share: when a source turned bad.

    One row per (datasource, week_start) present, NULL datasource a group and
    week_start NULL for trips without a usable time (those always fail the
    time rule). invalid counts trips failing any rule; invalid_share is
    invalid / trips.
    """
    rules = trip_rules()
    fails = F.lit(False)
    for _, ok in rules:
        fails = fails | ~F.coalesce(ok, F.lit(False))
    checked = trip_checks(trips)
    return (checked.groupBy("datasource", week_start(F.col("_chk_time")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(fails).alias("invalid"))
            .withColumn("invalid_share", F.col("invalid") / F.col("trips")))


def quarantine_reason_counts(trips: DataFrame) -> DataFrame:
    """Trips failing each rule; all rules always listed."""
    rules = trip_rules()
    counts = trip_checks(trips).agg(*[F.count_if(~F.coalesce(ok, F.lit(False))).alias(name) for name, ok in rules])
    pairs = ", ".join(f"'{name}', `{name}`" for name in TRIP_RULE_NAMES)
    return counts.select(F.expr(f"stack({len(rules)}, {pairs}) as (reason, rows)"))


def require_valid_trips(trips: DataFrame) -> DataFrame:
    """One row with the number of valid trips; computing it raises when there are none."""
    passes = F.size(failed_rules(trip_rules())) == 0
    return require_rows(trip_checks(trips), passes, "valid_rows", "no valid trips: refusing to load gold")


def preview_trips(trips: DataFrame, n: int = 10) -> DataFrame:
    """The first n trips in a fixed total order, NULL first."""
    order = [F.asc_nulls_first(c) for c in
             ["landed_at", "source_file", "region", "origin_coord", "destination_coord", "datetime", "datasource"]]
    return preview(trips.select(*LANDING_FIELDS), n, order)


def parse_trip_points(trips: DataFrame) -> DataFrame:
    """Every distinct coordinate text of the trips with its parsed point (NULL if malformed)."""
    coords = (trips.select(F.col("origin_coord").alias("coord"))
              .union(trips.select(F.col("destination_coord").alias("coord")))
              .where(F.col("coord").isNotNull()).distinct())
    return coords.withColumn("point", parse_point("coord"))


def trip_time_keys(landing: DataFrame) -> DataFrame:
    """Calendar keys of every distinct trip-time text; all NULL for invalid text."""
    texts = landing.select("datetime").where(F.col("datetime").isNotNull()).distinct()
    return (with_time(texts)
            .select("datetime", to_minute(TS).alias("minute"), time_of_day(TS).alias("time_of_day"),
                    calendar_year(TS).alias("year"), iso_week(TS).alias("iso_week"),
                    iso_year(TS).alias("iso_year"), week_start(TS).alias("week_start")))


def landing_file_report(landing: DataFrame) -> DataFrame:
    """Audit of every delivered file: deliveries, arrival range, and first-delivery line checks.

    Lines are summed up per delivery before the shuffle. Only to count the
    distinct ones do lines move: those of first deliveries, as two hashes each.
    """
    bad_time = F.col("_ts").isNull()
    bad_point = parse_point("origin_coord").isNull() | parse_point("destination_coord").isNull()
    deliveries = (landing.withColumn("_ts", parse_trip_time("datetime")).groupBy("source_file", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(bad_time).alias("bad_time_lines"), F.count_if(bad_point).alias("bad_point_lines"),
        F.min("_ts").alias("first_trip"), F.max("_ts").alias("last_trip")))
    first = F.min(F.struct("landed_at", "lines", "bad_time_lines", "bad_point_lines", "first_trip", "last_trip")).alias("_first")
    files = deliveries.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"), first)
    # Hashes pass over NULLs, so which fields are NULL is hashed too.
    line = [*TRIP_FIELDS, *[F.col(name).isNull() for name in TRIP_FIELDS]]
    distinct = (first_deliveries(landing)
                .select("source_file", F.xxhash64(*line).alias("_a"), F.xxhash64(F.lit("line"), *line).alias("_b")).distinct()
                .groupBy("source_file").agg(F.count(F.lit(1)).alias("_distinct")))
    return files.join(distinct, "source_file").select(
        "source_file", "deliveries", "first_landed_at", "last_landed_at", "_first.lines",
        (F.col("_first.lines") - F.col("_distinct")).alias("repeated_lines"),
        "_first.bad_time_lines", "_first.bad_point_lines", "_first.first_trip", "_first.last_trip")
