"""Questions over the typed route table (gold), its staging feed and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from routelake.functions.temporal import normalize_time_of_day, utc_date, week_start
from routelake.operators.merge import apply_changes, change_conflicts, rows_since
from routelake.operators.quality import CHECK_PREFIX, staging_checks, staging_rules
from routelake.operators.spatial_join import area_shapes, match_areas

ROUTE_KEY = ["region", "origin", "destination", "time_of_day"]


def regroup_routes(routes: DataFrame) -> DataFrame:
    """Merge route rows across regions and loads by parsed points and minute.

    ``num_trips`` counts loaded rows (not trips); ``total_trips`` sums trips.
    """
    return (routes.groupBy("origin", "destination", "time_of_day")
            .agg(F.count(F.lit(1)).alias("num_trips"), F.sum("trips").alias("total_trips")))


def gold_key_collisions(routes: DataFrame) -> DataFrame:
    """Routes loaded more than once within one batch."""
    return (routes.groupBy("batch_id", *ROUTE_KEY)
            .agg(F.count(F.lit(1)).alias("copies"), F.sum("trips").alias("trips"))
            .where(F.col("copies") >= 2))


def gold_batch_summary(routes: DataFrame) -> DataFrame:
    """Per load date and batch of the typed route table: rows, trips and load-time range."""
    return (routes.groupBy("load_date", "batch_id")
            .agg(F.count(F.lit(1)).alias("routes"), F.sum("trips").alias("trips"),
                 F.min("created_at").alias("first_created_at"), F.max("created_at").alias("last_created_at")))


def gold_weekly_region_trips(routes: DataFrame) -> DataFrame:
    """Route rows and trips of the typed table per region and load week (Monday)."""
    return (routes.groupBy("region", week_start("load_date").alias("load_week"))
            .agg(F.count(F.lit(1)).alias("routes"), F.sum("trips").alias("trips")))


def route_time_profile(routes: DataFrame) -> DataFrame:
    """Per parsed route: busiest minute of day (earliest on ties), its trips, totals and minutes used."""
    per_minute = (routes.groupBy("region", "origin", "destination", "time_of_day")
                  .agg(F.sum("trips").alias("_t")))
    # Largest trips first, then the earliest HH:mm (the larger negated text order).
    earliest = -(F.substring("time_of_day", 1, 2).cast("int") * 60 + F.substring("time_of_day", 4, 2).cast("int"))
    best = F.max(F.struct(F.col("_t"), earliest.alias("_early"), F.col("time_of_day"))).alias("_best")
    return (per_minute.groupBy("region", "origin", "destination")
            .agg(best, F.sum("_t").alias("total_trips"), F.count(F.lit(1)).alias("minutes"))
            .select("region", "origin", "destination",
                    F.col("_best.time_of_day").alias("busiest_minute"),
                    F.col("_best._t").alias("busiest_trips"), "total_trips", "minutes"))


def weekly_route_avg_in_polygon(routes: DataFrame, areas: DataFrame) -> DataFrame:
    """Mean trips per route row starting strictly inside each polygon, per ISO week of the UTC load time."""
    polygons = area_shapes(areas).where(F.col("kind") == "polygon")
    matched = match_areas(routes, "origin", polygons)
    return (matched.groupBy("area_id", F.weekofyear(utc_date("created_at")).alias("week"))
            .agg(F.avg("trips").alias("avg_trips")))


def staging_batch_report(staged: DataFrame) -> DataFrame:
    """Per staged batch: rows, rows passing every rule, and rows failing each rule."""
    rules = staging_rules()
    ok_all = F.lit(True)
    for _, ok in rules:
        ok_all = ok_all & F.coalesce(ok, F.lit(False))
    return staging_checks(staged).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(ok_all).alias("valid"),
        *[F.count_if(~F.coalesce(ok, F.lit(False))).alias(name) for name, ok in rules])


def time_of_day_forms(staged: DataFrame) -> DataFrame:
    """Every distinct staged time-of-day text with its normalised ``HH:mm`` (NULL if invalid)."""
    raw = staged.select(F.col("time_of_day").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.withColumn("time_of_day", normalize_time_of_day("raw"))


def conflicting_changes(changes: DataFrame, routes: DataFrame) -> DataFrame:
    """Correction ids that arrive in two or more different versions, and whether the table holds them."""
    return change_conflicts(changes, routes, "id")


def changes_since(changes: DataFrame, routes: DataFrame) -> DataFrame:
    """Correction rows newer than the typed table's latest load time."""
    return rows_since(changes, routes, "created_at")


def merge_changes(routes: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply corrections to the typed table by id: (merged table, ids refused as conflicting)."""
    return apply_changes(routes, changes, "id")


def preview_changes(routes: DataFrame, changes: DataFrame) -> DataFrame:
    """Weekly rows and trips per region before and after a merge of ``changes``, where they differ; nothing is written.

    Both versions of the table are counted in one aggregate, so a region or week
    is folded before the shuffle and no join compares the sides.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("region", week_start("load_date").alias("load_week"),
                           F.lit(1).alias(f"routes_{name}"), F.coalesce("trips", F.lit(0)).alias(f"trips_{name}"))

    merged, _ = merge_changes(routes, changes)
    counted = [f"{what}_{when}" for what in ("routes", "trips") for when in ("before", "after")]
    both = side(routes, "before").unionByName(side(merged, "after"), allowMissingColumns=True)
    return (both.groupBy("region", "load_week").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counted])
            .where("routes_before <> routes_after OR trips_before <> trips_after"))


def reconcile_load(staged: DataFrame, routes: DataFrame) -> DataFrame:
    """Staged route counts against the typed table, per batch.

    Routes (region, points, minute) are ``matched`` when both sides have the same
    sum of trips, ``changed`` when the sums differ, ``missing`` when only staged
    and ``surplus`` when only loaded. Staged rows that fail validation count
    nowhere, but their batch is listed.
    """
    checked = staging_checks(staged)
    valid = F.lit(True)
    for _, ok in staging_rules():
        valid = valid & F.coalesce(ok, F.lit(False))
    typed = {"region": F.col("region"), "origin": F.col(f"{CHECK_PREFIX}origin"),
             "destination": F.col(f"{CHECK_PREFIX}destination"), "time_of_day": F.col(f"{CHECK_PREFIX}time"), "staged": F.col("trips")}
    wanted = checked.select("batch_id", *[F.when(valid, value).alias(name) for name, value in typed.items()])
    loaded = routes.select("batch_id", *ROUTE_KEY, F.col("trips").alias("loaded"))
    sums = (wanted.unionByName(loaded, allowMissingColumns=True).groupBy("batch_id", *ROUTE_KEY)
            .agg(F.sum("staged").alias("staged"), F.sum("loaded").alias("loaded")))
    staged_only, loaded_only = F.col("loaded").isNull(), F.col("staged").isNull()
    return sums.groupBy("batch_id").agg(
        F.count_if(F.col("staged") == F.col("loaded")).alias("matched"),
        F.count_if(F.col("staged") != F.col("loaded")).alias("changed"),
        F.count_if(staged_only & ~loaded_only).alias("missing"),
        F.count_if(loaded_only & ~staged_only).alias("surplus"),
        F.coalesce(F.sum("staged"), F.lit(0)).alias("staged_trips"),
        F.coalesce(F.sum("loaded"), F.lit(0)).alias("loaded_trips"))


HISTORY_FIELDS = ["id", "version", "region", "origin", "destination", "time_of_day", "trips", "batch_id", "valid_from", "valid_to"]


def write_history(routes: DataFrame, changes: DataFrame, path: str) -> DataFrame:
    """Write every version of each route row with the period it held; return the versions as written.

    A version holds from its created_at until the next one of its id. Equal
    rows count once. Different rows of an id with one created_at contradict
    each other: they go to the folder ``rejected=true`` and the id's other
    versions stand. All of it takes one shuffle on the id after equal rows are folded.
    """
    in_time = Window.partitionBy("id").orderBy("created_at")
    rivals = F.count(F.lit(1)).over(in_time.rangeBetween(Window.currentRow, Window.currentRow))
    dated = (routes.unionByName(changes).distinct().withColumn("rejected", rivals > 1)
             .withColumn("valid_from", F.when(~F.col("rejected"), F.col("created_at"))))
    history = (dated.withColumn("version", F.when(~F.col("rejected"), F.count("valid_from").over(in_time)))
               .withColumn("valid_to", F.expr("lead(valid_from) IGNORE NULLS OVER (PARTITION BY id ORDER BY created_at)")))
    history.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("rejected").parquet(path)
    return routes.sparkSession.read.schema(history.schema).parquet(path).where("NOT rejected").select(*HISTORY_FIELDS)
