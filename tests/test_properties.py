"""Laws that hold for any input, checked on generated trips (odd values included)."""

# The trip rows and texts in these tests are made up for the tests, malformed values included.

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from routelake.functions.spatial import parse_point
from routelake.operators.merge import apply_changes
from routelake.plans import areas as area_plans
from routelake.plans import trips as T
from routelake.schemas import LANDING, ROUTES

LANDED = dt.datetime(2024, 1, 2, 3, 0, 0)

regions = st.sampled_from(["A", "B", " A", None])
sources = st.sampled_from(["x", "y", "X", None])
# Coordinates on a 1/8 grid so that boundary hits are exact; a few malformed texts.
coords = st.one_of(
    st.tuples(st.integers(-16, 48), st.integers(-16, 48)).map(lambda p: f"POINT ({p[0] / 8} {p[1] / 8})"),
    st.sampled_from(["POINT EMPTY", "bad", None, "point(1  2)"]))
times = st.one_of(
    st.datetimes(min_value=dt.datetime(2024, 12, 20), max_value=dt.datetime(2025, 1, 10)).map(
        lambda t: t.strftime("%Y-%m-%d %H:%M:%S")),
    st.sampled_from(["n/a", None, "2025-02-30 10:00:00"]))
trip_rows = st.lists(st.tuples(regions, coords, coords, times, sources), min_size=0, max_size=40)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows, partitions=3):
    full = [r + ("f1", LANDED) for r in rows]
    return spark.createDataFrame(full, LANDING).repartition(partitions)


def total(df, col):
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0]


@SETTINGS
@given(rows=trip_rows)
def test_counting_questions_share_one_total(spark, rows):
    df = frame(spark, rows)
    sourced = sum(1 for r in rows if r[4] is not None)
    assert total(T.route_counts(df), "trips") == sourced
    assert total(T.weekly_region_counts(df), "trips") == sourced
    assert total(T.region_weekly_avg(df), "total_trips") == sourced
    placed = df.where(parse_point("origin_coord").isNotNull() & parse_point("destination_coord").isNotNull()
                      & F.col("datasource").isNotNull()).count()
    assert total(T.similar_trips(df), "trips") == placed


@SETTINGS
@given(rows=trip_rows)
def test_results_do_not_depend_on_partitioning(spark, rows):
    one, many = frame(spark, rows, 1), frame(spark, rows, 7)
    for question in (T.route_counts, T.region_weekly_avg, T.source_rank, T.landing_file_report,
                     T.quarantine_trips, T.busiest_routes_per_region):
        a = sorted(map(repr, question(one).collect()))
        b = sorted(map(repr, question(many).collect()))
        assert a == b, question.__name__


@SETTINGS
@given(rows=trip_rows)
def test_rectangle_polygon_is_box_without_boundary(spark, rows):
    areas = spark.createDataFrame([
        (1, "b", "box", 0.0, 0.0, 2.0, 3.0, None),
        (2, "p", "polygon", None, None, None, None, "POLYGON ((0 0, 2 0, 2 3, 0 3, 0 0))"),
    ], "area_id bigint, name string, kind string, xmin double, ymin double, xmax double, ymax double, polygon_wkt string")
    df = frame(spark, rows)
    counts = {r.area_id: r.trips for r in area_plans.area_trip_counts(df, areas).collect()}
    boundary = 0
    for r in rows:
        text = r[1]
        if text and text.startswith("POINT (") and text.endswith(")"):
            x, y = map(float, text[7:-1].split())
            if 0 <= x <= 2 and 0 <= y <= 3 and (x in (0, 2) or y in (0, 3)):
                boundary += 1
    assert counts[2] == counts[1] - boundary


keys = st.sampled_from(["1", "2", "3", "4"])


@SETTINGS
@given(target=st.lists(keys, unique=True, max_size=4),
       updates=st.lists(st.tuples(keys, st.integers(0, 2)), max_size=6))
def test_repeating_an_upsert_changes_nothing(spark, target, updates):
    t0 = dt.datetime(2024, 1, 1)

    def routes(rows):
        return spark.createDataFrame(
            [(k, "R", {"lon": 1.0, "lat": 2.0}, {"lon": 3.0, "lat": 4.0}, "08:00", n, t0, t0.date(), "b")
             for k, n in rows], ROUTES)

    base, changes = routes([(k, 9) for k in target]), routes(updates)
    once, rejected = apply_changes(base, changes)
    twice, _ = apply_changes(once, changes)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    ids = [r.id for r in once.collect()]
    assert len(ids) == len(set(ids))
    conflicted = {r.id for r in rejected.collect()}
    expected = {k for k in {u[0] for u in updates} if len({u[1] for u in updates if u[0] == k}) > 1}
    assert conflicted == expected
