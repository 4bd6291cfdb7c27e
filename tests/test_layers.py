"""Sources, sinks and the batch dataflow: reruns, partition replacement, evolution."""

# The trip rows and texts in these tests are made up for the tests, malformed values included.

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from routelake.plans import trips as T
from routelake.schemas import LANDING, ROUTES
from routelake.sources.landing import read_landing_csv
from routelake.sources.layers import (export_json, read_evolving, read_layer, read_routes, write_clustered,
                                      write_routes, write_layer)

LANDED = dt.datetime(2024, 1, 2, 3, 0, 0)


def landing(spark, rows):
    return spark.createDataFrame(rows, LANDING)


def line(region, source_file, landed=LANDED, when="2024-01-01 09:00:00", source="s"):
    return (region, "POINT (1 2)", "POINT (3 4)", when, source, source_file, landed)


def test_csv_landing_read_keeps_bad_times_and_rejects_reordered_headers(spark, scratch):
    good = os.path.join(scratch, "landing", "2024-01-02")
    os.makedirs(good)
    with open(os.path.join(good, "trips_000_00.csv"), "w") as f:
        f.write("region,origin_coord,destination_coord,datetime,datasource\n")
        f.write("A,POINT (1 2),POINT (3 4),2024-01-01 09:00:00,s\n")
        f.write("B,POINT (1 2),POINT (3 4),junk,s\n")
    df = read_landing_csv(spark, os.path.join(scratch, "landing"), root=scratch)
    rows = sorted(df.collect(), key=lambda r: r.region)
    assert [r.datetime for r in rows] == ["2024-01-01 09:00:00", "junk"]
    assert rows[0].source_file == "landing/2024-01-02/trips_000_00.csv"
    assert rows[0].landed_at is not None
    trips = T.with_time(df).select("_ts").collect()
    assert sorted(r._ts is None for r in trips) == [False, True]

    bad = os.path.join(scratch, "landing", "2024-01-03")
    os.makedirs(bad)
    with open(os.path.join(bad, "trips_000_00.csv"), "w") as f:
        f.write("region,destination_coord,origin_coord,datetime,datasource\n")
        f.write("A,POINT (3 4),POINT (1 2),2024-01-01 09:00:00,s\n")
    with pytest.raises(Exception):
        read_landing_csv(spark, os.path.join(scratch, "landing")).collect()


def _routes(spark, batch, n, load_date=dt.date(2024, 1, 1)):
    created = dt.datetime.combine(load_date, dt.time(3))
    return spark.createDataFrame(
        [(f"{batch}-{i}", "R", {"lon": 1.0, "lat": 2.0}, {"lon": 3.0, "lat": 4.0}, "08:00", i, created, load_date, batch)
         for i in range(n)], ROUTES)


def test_write_routes_replaces_only_the_rewritten_batch(spark, scratch):
    path = os.path.join(scratch, "routes")
    write_routes(_routes(spark, "b1", 3).unionByName(_routes(spark, "b2", 2)), path)
    write_routes(_routes(spark, "b1", 1), path)
    got = sorted((r.batch_id, r.id) for r in read_routes(spark, path).collect())
    assert got == [("b1", "b1-0"), ("b2", "b2-0"), ("b2", "b2-1")]
    assert os.path.isdir(os.path.join(path, "load_date=2024-01-01", "batch_id=b2"))
    assert read_routes(spark, path).schema == ROUTES


def test_copies_of_a_frequent_row_are_numbered_without_gaps(spark):
    from routelake.operators.keys import number_copies
    rows = spark.createDataFrame([("a",)] * 25 + [("b",), (None,)], "v string")
    got = sorted((r.v or "", r.copy) for r in number_copies(rows, at_once=10).collect())
    assert got == sorted([("a", n) for n in range(25)] + [("b", 0), ("", 0)])


def test_clustered_layout_filters_by_region(spark, scratch):
    path = os.path.join(scratch, "clustered")
    df = _routes(spark, "b1", 50).withColumn("region", F.when(F.col("trips") % 2 == 0, "A").otherwise("B"))
    write_clustered(df, path, files=4)
    back = spark.read.schema(ROUTES).parquet(path)
    assert back.where(F.col("region") == "A").count() == 25
    plan = back.where(F.col("region") == "A")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,A)]" in plan


def test_evolving_schema_merges_and_type_conflicts_fail(spark, scratch):
    base = os.path.join(scratch, "evolving")
    spark.createDataFrame([(1, "a")], "k int, v string").write.mode("append").parquet(base)
    spark.createDataFrame([(2, "b", "v2")], "k int, v string, tag string").write.mode("append").parquet(base)
    got = sorted(tuple(r) for r in read_evolving(spark, base).select("k", "v", "tag").collect())
    assert got == [(1, "a", None), (2, "b", "v2")]
    conflict = os.path.join(scratch, "conflict")
    spark.createDataFrame([(1, "a")], "k int, v string").write.mode("append").parquet(conflict)
    spark.createDataFrame([(2, 5)], "k int, v int").write.mode("append").parquet(conflict)
    with pytest.raises(Exception):
        read_evolving(spark, conflict).collect()


def test_export_json_writes_one_object_per_row(spark, scratch):
    path = os.path.join(scratch, "json")
    export_json(spark.createDataFrame([(1, '{"results":[]}')], "area_id bigint, body string"), path)
    assert spark.read.json(path).collect()[0].area_id == 1


def test_csv_landing_with_inferred_types(spark, scratch):
    folder = os.path.join(scratch, "landing", "2024-01-02")
    os.makedirs(folder)
    with open(os.path.join(folder, "trips_000_00.csv"), "w") as f:
        f.write("region,origin_coord,destination_coord,datetime,datasource\n")
        f.write("A,POINT (1 2),POINT (3 4),2024-01-01 09:00:00,s\n")
    df = read_landing_csv(spark, os.path.join(scratch, "landing"), infer=True)
    assert dict(df.dtypes)["datetime"] == "timestamp"
    assert df.count() == 1


def test_command_line_lists_and_runs_jobs(spark, scratch, capsys):
    from routelake.__main__ import available_jobs, main
    from tests.conftest import data_dir
    assert "region_weekly_avg" in available_jobs() and "_landing" not in available_jobs()
    assert main(["list"]) == 0
    assert "route_counts" in capsys.readouterr().out
    out = os.path.join(scratch, "top")
    assert main(["run", "top_regions", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 2


def test_points_flatten_for_databases_and_rebuild_exactly(spark):
    from routelake.sources.jdbc import flatten_points, rebuild_points
    routes = _routes(spark, "b1", 3).unionByName(
        _routes(spark, "b2", 1).withColumn("destination", F.lit(None).cast("struct<lon:double,lat:double>")))
    flat = flatten_points(routes)
    assert "origin" not in flat.columns and {"origin_lon", "origin_lat", "destination_lon"} <= set(flat.columns)
    back = rebuild_points(flat).select(*routes.columns)
    assert back.schema == routes.schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, routes.collect()))


def test_command_line_daily_run_from_a_csv_landing_zone(spark, scratch, capsys):
    from routelake.__main__ import main
    folder = os.path.join(scratch, "landing", "2024-01-02")
    os.makedirs(folder)
    with open(os.path.join(folder, "trips_000_00.csv"), "w") as f:
        f.write("region,origin_coord,destination_coord,datetime,datasource\n")
        f.write("A,POINT (1 2),POINT (3 4),2024-01-01 09:00:00,s\n")
        f.write("A,POINT (1 2),POINT (3 4),2024-01-01 09:00:40,s\n")
        f.write(",POINT (1 2),POINT (3 4),2024-01-01 09:00:40,s\n")
    lake = os.path.join(scratch, "lake")
    args = ["daily", os.path.join(scratch, "landing"), lake, "--landing-root", scratch]
    assert main(args) == 0 and main(args) == 0
    routes = spark.read.parquet(os.path.join(lake, "gold", "routes")).collect()
    assert [(r.trips, r.batch_id) for r in routes] == [(2, "landing/2024-01-02/trips_000_00.csv")]


def test_history_has_no_gaps_and_sets_contradicting_rows_aside(spark, scratch):
    from routelake.plans import gold

    def route(key, trips, day):
        at = dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)
        return (key, "A", (1.0, 2.0), (3.0, 4.0), "09:03", trips, at, at.date(), "b")

    table = spark.createDataFrame([route("x", 1, 5), route("y", 1, 1)], ROUTES)
    fixes = spark.createDataFrame([
        route("x", 1, 5), route("x", None, 2), route("x", 1, 9),  # sent again, dated before the table's row, unchanged later
        route("x", 7, 7), route("x", 8, 7), route("x", 9, 7),  # contradict each other
    ], ROUTES)
    path = os.path.join(scratch, "history")
    rows = gold.write_history(table, fixes, path).orderBy("id", "version").collect()
    assert [(r.id, r.version, r.trips, r.valid_from.day, r.valid_to and r.valid_to.day) for r in rows] == [
        ("x", 1, None, 2, 5), ("x", 2, 1, 5, 9), ("x", 3, 1, 9, None), ("y", 1, 1, 1, None)]
    aside = spark.read.parquet(os.path.join(path, "rejected=true")).collect()
    assert sorted(r.trips for r in aside) == [7, 8, 9]
    nothing = spark.createDataFrame([], ROUTES)
    assert gold.write_history(nothing, nothing, os.path.join(scratch, "no-history")).count() == 0


def test_layers_are_added_to_or_replaced_as_a_whole(spark, scratch):
    path = os.path.join(scratch, "layer")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "n int, part string")
    write_layer(rows, path, partition_by=["part"])
    write_layer(rows.where("n = 1"), path, partition_by=["part"])
    assert sorted(r.n for r in read_layer(spark, path).collect()) == [1, 1, 2, 3]
    write_layer(rows.where("n = 2"), path, mode="overwrite", partition_by=["part"])
    assert [tuple(r) for r in read_layer(spark, path, rows.schema).collect()] == [(2, "b")]
    write_layer(rows, f"{path}-json", format="json")
    assert spark.read.json(f"{path}-json").count() == 3
