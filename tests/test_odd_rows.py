"""Queries without a reference answer, run over the odd-rows tables and checked against exact laws."""

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from routelake.functions.spatial import parse_point
from routelake.functions.temporal import hour_of_day, minute_of_day, parse_trip_time
from routelake.plans import jobs
from routelake.sources.landing import load_trips
from tests.conftest import data_dir

ODD = data_dir("odd")


@pytest.fixture(scope="module")
def trips(spark):
    return load_trips(spark, ODD).collect()


def test_distinct_routes_within_five_percent(spark, trips):
    exact = defaultdict(set)
    for r in trips:
        exact[r.region]
        if r.origin_coord is not None and r.destination_coord is not None:
            exact[r.region].add((r.origin_coord, r.destination_coord))
    got = {r.region: r.approx_routes for r in jobs.approx_distinct_routes(spark, ODD).collect()}
    assert set(got) == set(exact)
    for region, routes in exact.items():
        assert abs(got[region] - len(routes)) <= 0.05 * len(routes)


def test_departure_quantiles_within_one_percent_of_rank(spark):
    minutes = defaultdict(list)
    rows = load_trips(spark, ODD).select("region", minute_of_day(parse_trip_time("datetime")).alias("m")).collect()
    for r in rows:
        if r.m is not None:
            minutes[r.region].append(r.m)
    got = jobs.approx_departure_quantiles(spark, ODD).collect()
    assert {r.region for r in got} == set(minutes)
    for r in got:
        values = sorted(minutes[r.region])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, m in enumerate(values) if m == v]
            assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n


def test_heavy_hitters_bounds(spark, trips):
    n = len(trips)
    f = Counter((r.origin_coord, r.destination_coord) for r in trips
                if r.origin_coord is not None and r.destination_coord is not None)
    got = {(r.origin_coord, r.destination_coord): r.trips for r in jobs.heavy_hitter_routes(spark, ODD).collect()}
    assert all(k in got for k, c in f.items() if c >= 0.001 * n)
    assert all(f[k] >= 0.0005 * n and f[k] - 0.0005 * n <= est <= f[k] for k, est in got.items())


def test_loaded_routes_match_the_valid_staged_rows(spark):
    loaded = jobs.load_routes(spark, ODD)
    report = jobs.staging_batch_report(spark, ODD)
    assert loaded.count() == report.agg(F.sum("valid")).first()[0]
    assert loaded.select("id").distinct().count() == loaded.count()
    again = jobs.load_routes(spark, ODD)
    assert sorted(r.id for r in again.select("id").collect()) == sorted(r.id for r in loaded.select("id").collect())
    assert loaded.where(F.col("time_of_day").rlike(r"^\d{2}:\d{2}$")).count() == loaded.count()


def test_exported_bodies_hold_the_weekly_box_counts(spark):
    bodies = {r.area_id: json.loads(r.body)["results"] for r in jobs.export_weekly_bbox_json(spark, ODD).collect()}
    weekly = defaultdict(list)
    for r in jobs.weekly_counts_in_bbox(spark, ODD).collect():
        weekly[r.area_id].append((None if r.week is None else r.week.isoformat(), r.trips))
    assert set(weekly) <= set(bodies)
    for area, results in bodies.items():
        assert [(x["week"], x["average"]) for x in results] == sorted(
            weekly.get(area, []), key=lambda t: (t[0] is not None, t[0] or ""))


def test_route_components_partition_the_grid_nodes(spark):
    usable = (load_trips(spark, ODD)
              .withColumn("_o", parse_point("origin_coord")).withColumn("_d", parse_point("destination_coord"))
              .withColumn("_t", parse_trip_time("datetime"))
              .where(F.col("_o").isNotNull() & F.col("_d").isNotNull() & F.col("_t").isNotNull()))
    node = [F.floor(F.col("_o.lon") / 0.25), F.floor(F.col("_o.lat") / 0.25),
            F.floor(F.col("_d.lon") / 0.25), F.floor(F.col("_d.lat") / 0.25)]
    nodes = usable.select("region", hour_of_day("_t").alias("h"), *node).distinct().count()
    components = jobs.similar_route_components(spark, ODD)
    totals = components.agg(F.sum("nodes"), F.sum("trips")).first()
    assert totals[0] == nodes and totals[1] == usable.count()


def test_every_trip_gets_one_cluster(spark, trips):
    clusters = jobs.similar_trip_clusters(spark, ODD)
    assert clusters.count() == len(trips)
    assert clusters.where(F.col("cluster").isNull()).count() == 0
