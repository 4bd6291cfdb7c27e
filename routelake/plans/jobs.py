"""Runnable jobs: each takes a session and a data folder and returns its result.

A data folder holds the input tables as ``<name>.parquet`` (``trip_landing``,
``route_staging``, ``route_store``, ``route_changes``, ``areas``). Jobs that
write (layers, sinks, loads) write into a fresh folder under the session's
shared checkpoint folder and return what they read back, so the returned
rows are what a reader of the written data sees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from routelake.plans import areas as area_plans
from routelake.plans import cleansing, dataflow, density, gold, levels, network, overlap
from routelake.plans import trips as trip_plans
from routelake.schemas import LANDING_FIELDS, ROUTES
from routelake.session import new_run_dir
from routelake.sources.landing import load_trips, read_landing, table_path
from routelake.sources.layers import (export_json, read_routes, register_views, write_clustered,
                                      write_routes)


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, table_path(data_dir, "trip_landing"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _routes(spark: SparkSession, data_dir: str, name: str = "route_store") -> DataFrame:
    return spark.read.schema(ROUTES).parquet(table_path(data_dir, name))


# Trip questions ----------------------------------------------------------------

def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per region, raw origin and destination text and minute of day."""
    return trip_plans.route_counts(load_trips(spark, data_dir))


def weekly_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a datasource per region and (year, ISO week); calendar year by default."""
    return trip_plans.weekly_region_counts(load_trips(spark, data_dir))


def region_weekly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly average trips per region over the weeks seen in any region."""
    return trip_plans.region_weekly_avg(load_trips(spark, data_dir))


def region_weekly_avg_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly average trips per region over the weeks seen in any region."""
    return trip_plans.region_weekly_avg(load_trips(spark, data_dir), week_key="iso")


def trip_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar keys of every distinct trip-time text; all NULL for invalid text."""
    return trip_plans.trip_time_keys(_landing(spark, data_dir))


def active_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (calendar year, ISO week) pairs with trips; the NULL pair counts once."""
    return trip_plans.active_weeks(load_trips(spark, data_dir))


def region_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (region, datasource) pairs among trips, NULLs kept."""
    return trip_plans.region_sources(load_trips(spark, data_dir))


def region_weekly_avg_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly average trips per region and datasource, over the weeks seen anywhere."""
    return trip_plans.region_weekly_avg_by_source(load_trips(spark, data_dir))


def source_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and latest trip minute per (region, datasource)."""
    return trip_plans.source_activity(load_trips(spark, data_dir))


def source_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """All (region, datasource) pairs ranked by trips, then recency (NULL first); ties share."""
    return trip_plans.source_rank(load_trips(spark, data_dir))


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` regions with most trips; ties by region ascending, NULL last."""
    return trip_plans.top_regions(load_trips(spark, data_dir), k=2)


def dominant_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """In the k busiest regions, the (region, datasource) pair with most trips."""
    return trip_plans.dominant_source(load_trips(spark, data_dir), k=2)


def latest_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the k busiest regions, the datasource(s) seen most recently (to the minute)."""
    return trip_plans.latest_source(load_trips(spark, data_dir), k=2)


def regions_for_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct regions with a trip whose datasource equals ``source`` exactly."""
    return trip_plans.regions_for_source(load_trips(spark, data_dir), "tram_pass")


def similar_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a datasource per region, origin cell, destination cell and time bucket."""
    return trip_plans.similar_trips(load_trips(spark, data_dir), cell=0.25, bucket_minutes=60)


def similar_route_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitive groups of grid routes: same region and hour, every cell index within one."""
    return trip_plans.similar_route_components(load_trips(spark, data_dir), cell=0.25)


def region_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per region and wall-clock hour of day (trips without a time left out)."""
    return trip_plans.region_hourly_profile(load_trips(spark, data_dir))


def daily_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per region and calendar day of the trip (trips without a time left out)."""
    return trip_plans.daily_region_counts(load_trips(spark, data_dir))


def source_weekly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each datasource's share of its region's trips per week (shares of a week sum to 1)."""
    return trip_plans.source_weekly_share(load_trips(spark, data_dir))


def region_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly trips per region beside the count of the week 7 days earlier (0 if none)."""
    return trip_plans.region_week_over_week(load_trips(spark, data_dir))


def route_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly trips per raw-text route beside the previous week's count, to spot new or fading routes."""
    return trip_plans.route_growth(load_trips(spark, data_dir))


def region_source_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and week, the leading datasource and whether the lead changed from the week before."""
    return trip_plans.region_source_switches(load_trips(spark, data_dir))


def region_weekly_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL datasource texts per region and week start."""
    return trip_plans.region_weekly_distinct_sources(load_trips(spark, data_dir))


def region_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: trips, trips without a usable time, and the first and last trip time."""
    return trip_plans.region_time_span(load_trips(spark, data_dir))


def late_row_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and week, trips that arrived on time (lag <= 1 day) and late."""
    return trip_plans.late_row_impact(load_trips(spark, data_dir))


def region_weekly_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each region's weekly trip count grew load by load, as late trips arrived."""
    return trip_plans.region_weekly_revisions(load_trips(spark, data_dir))


def arrival_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per whole-day lag between the trip date and the UTC arrival date."""
    return trip_plans.arrival_lag_histogram(load_trips(spark, data_dir))


def region_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region spellings that differ from another only by case or outer white space."""
    return trip_plans.region_name_variants(load_trips(spark, data_dir))


def source_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Datasource spellings that differ from another only by case or outer white space."""
    return trip_plans.source_label_variants(load_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (origin, destination) texts per region: HyperLogLog++ where large, exact where small."""
    return trip_plans.approx_distinct_routes(load_trips(spark, data_dir))


def approx_departure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile departure minute per region (values from the data)."""
    return trip_plans.approx_departure_quantiles(load_trips(spark, data_dir))


def heavy_hitter_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-text routes carrying at least ``support`` of all trips, counted within ``error * N`` below."""
    return trip_plans.heavy_hitter_routes(load_trips(spark, data_dir), support=0.001, error=0.0005)


def busiest_routes_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The n most travelled parsed (origin, destination) pairs per region, ranked 1..n."""
    return trip_plans.busiest_routes_per_region(load_trips(spark, data_dir), n=3)


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data quality per reporting source: which app or fleet sends unusable or late trips."""
    return trip_plans.source_quality_report(load_trips(spark, data_dir))


def source_weekly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per datasource and week, how many trips failed validation and their share: when a source turned bad."""
    return trip_plans.source_weekly_quality(load_trips(spark, data_dir))


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips failing each rule; all rules always listed."""
    return trip_plans.quarantine_reason_counts(load_trips(spark, data_dir))


def require_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the number of valid trips; computing it raises when there are none."""
    return trip_plans.require_valid_trips(load_trips(spark, data_dir))


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first n trips in a fixed total order, NULL first."""
    return trip_plans.preview_trips(load_trips(spark, data_dir), n=10)


def parse_trip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct coordinate text of the trips with its parsed point (NULL if malformed)."""
    return trip_plans.parse_trip_points(load_trips(spark, data_dir))


def landing_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of every delivered file: deliveries, arrival range, and first-delivery line checks."""
    return trip_plans.landing_file_report(_landing(spark, data_dir))


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid trips and the quarantine in one pass; return the quarantine as written."""
    from routelake.operators.quality import read_checked_trips, write_checked_trips
    out = new_run_dir(spark, "quarantine_trips")
    write_checked_trips(load_trips(spark, data_dir), out)
    return read_checked_trips(spark, out)[1].select(*LANDING_FIELDS, "reasons")


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line kilometres of trips per region and datasource, to compare the use of fleets."""
    return trip_plans.trip_distances(load_trips(spark, data_dir))


def forecast_region_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of each region's daily trips over the last four weeks of the data, beside what happened."""
    return trip_plans.forecast_region_trips(load_trips(spark, data_dir), dt.date(2025, 3, 5), days=28)


def similar_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn k-means clusters of trips by origin, destination and time of day; assign every trip one."""
    return trip_plans.trip_clusters(load_trips(spark, data_dir))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trips of each datasource another one seems to report too, within two minutes and 100 m at both ends."""
    return overlap.source_overlap(load_trips(spark, data_dir))


def region_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which each region's weekly trips kept one level, over the 30 whole weeks of the data."""
    return levels.region_level_shifts(load_trips(spark, data_dir), dt.date(2024, 9, 2), weeks=30)


def cleanse_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleansed trip table: typed values, one spelling per label, each trip once; bad rows are set aside."""
    return cleansing.cleanse_trips(load_trips(spark, data_dir), new_run_dir(spark, "cleanse_trips"))


# Spatial questions -------------------------------------------------------------

def trips_in_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips starting inside one area, repeats kept, columns unchanged; empty for an invalid area."""
    return area_plans.trips_in_area(load_trips(spark, data_dir), _table(spark, data_dir, "areas"), 1017)


def area_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per valid area and hour of day, for demand profiles."""
    return area_plans.area_hourly_profile(load_trips(spark, data_dir), _table(spark, data_dir, "areas"))


# A caller's own areas: a box (xmin, ymin, xmax, ymax) and a one-ring polygon.
OWN_BOX = (7.672837913286881, 44.9957109242058, 10.07299025213017, 53.62044974829032)
OWN_POLYGON = "POLYGON ((0 40, 20 40, 20 50, 10 45, 0 50, 0 40))"


def weekly_avg_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly average of trips starting in one box, one polygon and the region with most trips."""
    trips = load_trips(spark, data_dir)
    top = trips.where("region IS NOT NULL").groupBy("region").count().orderBy(F.desc("count"), "region").first()
    asked = {"box": {"bbox": OWN_BOX}, "polygon": {"polygon": OWN_POLYGON}, "region": {"region": top["region"] if top else ""}}
    answers = [area_plans.weekly_avg_in(trips, **area).select(F.lit(name).alias("area"), "*") for name, area in asked.items()]
    return answers[0].unionByName(answers[1]).unionByName(answers[2])


def map_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip starts and ends per web map tile at zoom levels 0 to 14, for a zoomable demand map."""
    return density.map_tile_counts(load_trips(spark, data_dir))


def departure_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells around which significantly more trips start than elsewhere, to site stations or vehicles."""
    return density.departure_hot_spots(load_trips(spark, data_dir))


def central_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells ranked by how strongly the whole network of trips leads to them, to find hubs that counts miss."""
    return network.central_places(load_trips(spark, data_dir))


def predict_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of the last four weeks of the data with their destination as guessed when they started, beside the real one."""
    return network.predict_destinations(load_trips(spark, data_dir), dt.date(2025, 3, 5))


def area_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per valid area, 0 for an area with none."""
    return area_plans.area_trip_counts(load_trips(spark, data_dir), _table(spark, data_dir, "areas"))


def weekly_counts_in_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per box area and week (Monday; NULL for trips without time)."""
    return area_plans.weekly_counts_in_bbox(load_trips(spark, data_dir), _table(spark, data_dir, "areas"))


def weekly_counts_in_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips strictly inside each polygon area per week."""
    return area_plans.weekly_counts_in_polygon(load_trips(spark, data_dir), _table(spark, data_dir, "areas"))


def area_weekly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly average trips (with a datasource) starting in each area."""
    return area_plans.area_weekly_avg(load_trips(spark, data_dir), _table(spark, data_dir, "areas"))


def area_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per valid area and datasource (NULL a group)."""
    return area_plans.area_source_counts(load_trips(spark, data_dir), _table(spark, data_dir, "areas"))


def area_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route counts inside each area: trips with a datasource per area, raw route text and minute of day."""
    return area_plans.area_route_counts(load_trips(spark, data_dir), _table(spark, data_dir, "areas"))


def area_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination flows between named areas."""
    return area_plans.area_flows(load_trips(spark, data_dir), _table(spark, data_dir, "areas"))


def export_weekly_bbox_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-box response bodies as JSON files; return them as read back."""
    out = new_run_dir(spark, "export_weekly_bbox_json")
    bodies = area_plans.weekly_bbox_bodies(load_trips(spark, data_dir), _table(spark, data_dir, "areas"))
    export_json(bodies, out)
    return spark.read.schema("area_id bigint, body string").json(out)


# Typed route table -------------------------------------------------------------

def regroup_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge route rows across regions and loads by parsed points and minute."""
    return gold.regroup_routes(_routes(spark, data_dir))


def gold_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes loaded more than once within one batch."""
    return gold.gold_key_collisions(_routes(spark, data_dir))


def gold_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date and batch of the typed route table: rows, trips and load-time range."""
    return gold.gold_batch_summary(_routes(spark, data_dir))


def gold_weekly_region_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows and trips of the typed table per region and load week (Monday)."""
    return gold.gold_weekly_region_trips(_routes(spark, data_dir))


def route_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsed route: busiest minute of day (earliest on ties), its trips, totals and minutes used."""
    return gold.route_time_profile(_routes(spark, data_dir))


def weekly_route_avg_in_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trips per route row starting strictly inside each polygon, per ISO week of the UTC load time."""
    return gold.weekly_route_avg_in_polygon(_routes(spark, data_dir), _table(spark, data_dir, "areas"))


def staging_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged batch: rows, rows passing every rule, and rows failing each rule."""
    return gold.staging_batch_report(_table(spark, data_dir, "route_staging"))


def normalize_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct staged time-of-day text with its normalised ``HH:mm`` (NULL if invalid)."""
    return gold.time_of_day_forms(_table(spark, data_dir, "route_staging"))


def change_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correction ids that arrive in two or more different versions, and whether the table holds them."""
    return gold.conflicting_changes(_routes(spark, data_dir, "route_changes"), _routes(spark, data_dir))


def rows_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correction rows newer than the typed table's latest load time."""
    return gold.changes_since(_routes(spark, data_dir, "route_changes"), _routes(spark, data_dir))


def upsert_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections into a new version of the route table; conflicting ids are written aside."""
    out = new_run_dir(spark, "upsert_routes")
    merged, rejected = gold.merge_changes(_routes(spark, data_dir), _routes(spark, data_dir, "route_changes"))
    rejected.write.mode("overwrite").parquet(f"{out}/rejected_ids")
    merged.write.mode("overwrite").parquet(f"{out}/routes")
    return spark.read.schema(ROUTES).parquet(f"{out}/routes")


def preview_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly figures per region that merging the corrections would change; the table stays as it is."""
    return gold.preview_changes(_routes(spark, data_dir), _routes(spark, data_dir, "route_changes"))


def write_routes_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed route table partitioned by load date and batch; return it as read back."""
    out = new_run_dir(spark, "write_routes_partitioned")
    write_routes(_routes(spark, data_dir), out)
    return read_routes(spark, out)


def write_clustered_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the typed route table range-clustered by region and origin; return it as read back."""
    out = new_run_dir(spark, "write_clustered_routes")
    write_clustered(_routes(spark, data_dir), out)
    return spark.read.schema(ROUTES).parquet(out)


def load_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staged route counts and load the valid ones into the typed route table."""
    out = new_run_dir(spark, "load_routes")
    staged = dataflow.read_staging(spark, table_path(data_dir, "route_staging"))
    return dataflow.load_routes(spark, staged, f"{out}/routes", f"{out}/quarantine")


def reconcile_route_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, routes that staging and the typed table agree on, and those missing, surplus or changed."""
    return gold.reconcile_load(_table(spark, data_dir, "route_staging"), _routes(spark, data_dir))


def route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each typed route row with the period it held; contradicting rows are set aside."""
    out = new_run_dir(spark, "route_history")
    return gold.write_history(_routes(spark, data_dir), _routes(spark, data_dir, "route_changes"), out)


# Layers ------------------------------------------------------------------------

def build_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load first deliveries of the landing rows into a fresh bronze layer; return bronze as written."""
    out = new_run_dir(spark, "build_bronze")
    dataflow.build_bronze(spark, _landing(spark, data_dir), out)
    return dataflow.read_bronze(spark, out)


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from all of bronze: trips, route_counts and region_weekly_avg."""
    out = new_run_dir(spark, "build_silver")
    dataflow.build_bronze(spark, _landing(spark, data_dir), f"{out}/bronze")
    return dataflow.build_silver(spark, f"{out}/bronze", f"{out}/silver")


def run_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing -> bronze -> silver -> typed route table in one application; safe to rerun."""
    out = new_run_dir(spark, "run_daily_load")
    return dataflow.run_daily_load(spark, _landing(spark, data_dir), out)


def sql_regions_for_source(spark: SparkSession, data_dir: str, source: str = "tram_pass") -> DataFrame:
    """Analyst SQL with a named parameter over the registered layer views."""
    bronze = dataflow.bronze_rows(_landing(spark, data_dir))
    silver = dataflow.silver_trips(bronze)
    register_views(spark, {
        "bronze": bronze,
        "trips": silver,
        "route_counts": trip_plans.route_counts(silver),
        "region_weekly_avg": trip_plans.region_weekly_avg(silver),
        "routes": _routes(spark, data_dir),
    })
    return spark.sql(REGIONS_FOR_SOURCE_TEXT, args={"src": source})


# The analyst's question text: regions in which a datasource appears.
REGIONS_FOR_SOURCE_TEXT = (
    "WITH f AS (SELECT region FROM trips WHERE datasource = :src), "
    "d AS (SELECT DISTINCT region FROM f) SELECT region FROM d")
