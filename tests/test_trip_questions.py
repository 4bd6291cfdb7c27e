"""Semantics of the trip questions on small made-up trips."""

# The trip rows and texts in these tests are made up for the tests, malformed values included.

import datetime as dt
import math

import pytest

from routelake.plans import areas as area_plans
from routelake.plans import trips as T
from routelake.schemas import LANDING

LANDED = dt.datetime(2024, 1, 2, 3, 0, 0)


def trips_df(spark, rows):
    """Rows: (region, origin, destination, datetime, datasource[, source_file, landed_at])."""
    full = []
    for r in rows:
        r = tuple(r)
        if len(r) == 5:
            r = r + ("landing/2024-01-02/trips_000_00.csv", LANDED)
        full.append(r)
    return spark.createDataFrame(full, LANDING)


def test_route_counts_group_raw_text_and_skip_null_sources(spark):
    df = trips_df(spark, [
        ("A", "POINT (1 2)", "POINT (3 4)", "2024-01-01 09:03:01", "x"),
        ("A", "POINT (1 2)", "POINT (3 4)", "2024-01-01 09:03:59", "x"),
        ("A", "POINT (1 2)", "POINT (3 4)", "2024-01-01 09:04:00", "x"),
        ("A", "POINT (1.0 2.0)", "POINT (3 4)", "2024-01-01 09:03:00", "x"),
        ("A", "POINT (1 2)", "POINT (3 4)", "2024-01-01 10:00:00", None),
        (None, None, None, None, "x"),
    ])
    got = {(r.origin_coord, r.time_of_day): r.trips for r in T.route_counts(df).collect() if r.region}
    assert got == {("POINT (1 2)", "09:03"): 2, ("POINT (1 2)", "09:04"): 1,
                   ("POINT (1.0 2.0)", "09:03"): 1, ("POINT (1 2)", "10:00"): 0}
    nulls = [r for r in T.route_counts(df).collect() if r.region is None]
    assert len(nulls) == 1 and nulls[0].trips == 1 and nulls[0].time_of_day is None


def test_region_weekly_avg_uses_a_global_divisor(spark):
    df = trips_df(spark, [
        ("A", "p", "q", "2024-01-01 10:00:00", "s"), ("A", "p", "q", "2024-01-02 10:00:00", "s"),
        ("B", "p", "q", "2024-01-03 10:00:00", "s"), ("B", "p", "q", "2024-01-15 10:00:00", "s"),
    ])
    got = {r.region: (r.total_trips, r.avg_trips) for r in T.region_weekly_avg(df).collect()}
    assert got == {"A": (2, 1.0), "B": (2, 1.0)}


def test_null_time_adds_one_week(spark):
    df = trips_df(spark, [("A", "p", "q", "2024-01-01 10:00:00", "s"), ("A", "p", "q", "junk", "s")])
    assert [(r.total_trips, r.avg_trips) for r in T.region_weekly_avg(df).collect()] == [(2, 1.0)]


def test_calendar_versus_iso_week_keys(spark):
    df = trips_df(spark, [("A", "p", "q", t, "s") for t in
                          ["2018-01-01 10:00:00", "2018-12-31 10:00:00", "2019-01-01 10:00:00"]])
    cal = {(r.year, r.week): r.trips for r in T.weekly_region_counts(df).collect()}
    iso = {(r.year, r.week): r.trips for r in T.weekly_region_counts(df, "iso").collect()}
    assert cal == {(2018, 1): 2, (2019, 1): 1}
    assert iso == {(2018, 1): 1, (2019, 1): 2}


def test_empty_input_gives_empty_average(spark):
    assert T.region_weekly_avg(trips_df(spark, [])).count() == 0


def test_most_frequent_versus_latest_source(spark):
    df = trips_df(spark, [
        ("R", "p", "q", "2024-01-01 10:00:00", "x"), ("R", "p", "q", "2024-01-01 11:00:00", "x"),
        ("R", "p", "q", "2024-01-01 12:00:00", "x"), ("R", "p", "q", "2024-01-01 13:00:00", "y"),
    ])
    assert [(r.region, r.datasource) for r in T.dominant_source(df).collect()] == [("R", "x")]
    assert [(r.region, r.datasource) for r in T.latest_source(df).collect()] == [("R", "y")]


def test_top_k_ties_break_by_region_and_full_ties_keep_all(spark):
    df = trips_df(spark, [(r, "p", "q", "2024-01-01 10:00:30", "s") for r in ["C", "A", "B"]])
    assert [r.region for r in T.top_regions(df, 2).collect()] == ["A", "B"]
    assert sorted(r.region for r in T.dominant_source(df).collect()) == ["A", "B"]


def test_null_region_takes_a_top_slot_but_matches_nothing(spark):
    df = trips_df(spark, [(None, "p", "q", "2024-01-01 10:00:00", "s")] * 3
                  + [("A", "p", "q", "2024-01-01 10:00:00", "s")])
    assert [r.region for r in T.top_regions(df, 2).collect()] == [None, "A"]
    assert [r.region for r in T.dominant_source(df).collect()] == ["A"]


def test_latest_source_all_null_times_win_only_when_all_null(spark):
    df = trips_df(spark, [("R", "p", "q", None, "x"), ("R", "p", "q", "2024-01-01 10:00:00", "y"),
                          ("S", "p", "q", None, "z"), ("S", "p", "q", "bad", "w")])
    got = sorted((r.region, r.datasource) for r in T.latest_source(df).collect())
    assert got == [("R", "y"), ("S", "w"), ("S", "z")]


def test_similar_trips_cells_and_buckets(spark):
    df = trips_df(spark, [("A", "POINT (-0.125 0.125)", "POINT (0.3 0.3)", "2024-01-01 00:59:00", "s"),
                          ("A", "POINT (-0.2 0.2)", "POINT (0.4 0.4)", "2024-01-01 00:01:00", "s"),
                          ("A", "bad", "POINT (0.4 0.4)", "2024-01-01 00:01:00", "s")])
    rows = T.similar_trips(df).collect()
    assert [(r.origin_x, r.origin_y, r.dest_x, r.dest_y, r.time_bucket, r.trips) for r in rows] == [(-1, 0, 1, 1, 0, 2)]


def test_quarantine_reasons_in_rule_order(spark):
    df = trips_df(spark, [(None, "POINT (200 0)", "POINT (1 1)", "n/a", "s"),
                          ("A", "POINT (1 1)", "POINT EMPTY", "2024-01-01 00:00:00", None),
                          ("", "POINT (1 1)", "POINT (1 1)", "2024-01-01 00:00:00", "s")])
    got = [r.reasons for r in T.quarantine_trips(df).collect()]
    assert sorted(got) == sorted([["region_missing", "origin_invalid", "datetime_invalid"], ["destination_invalid"]])
    counts = {r.reason: r.rows for r in T.quarantine_reason_counts(df).collect()}
    assert counts == {"region_missing": 1, "origin_invalid": 1, "destination_invalid": 1, "datetime_invalid": 1}


def test_require_valid_trips_raises_without_valid_rows(spark):
    bad = trips_df(spark, [(None, "x", "y", "z", "s")])
    with pytest.raises(Exception, match="no valid trips"):
        T.require_valid_trips(bad).collect()
    good = trips_df(spark, [("A", "POINT (1 1)", "POINT (2 2)", "2024-01-01 00:00:00", "s")])
    assert T.require_valid_trips(good).collect()[0].valid_rows == 1


def test_first_delivery_only(spark):
    from routelake.sources.landing import first_deliveries
    later = LANDED + dt.timedelta(days=3)
    rows = [("A", "p", "q", "2024-01-01 00:00:00", "s", "f1", LANDED)] * 2 + \
           [("A", "p", "q", "2024-01-01 00:00:00", "s", "f1", later)] * 2 + \
           [("B", "p", "q", "2024-01-01 00:00:00", "s", "f2", later)]
    got = first_deliveries(spark.createDataFrame(rows, LANDING)).collect()
    assert sorted((r.source_file, r.landed_at) for r in got) == [("f1", LANDED), ("f1", LANDED), ("f2", later)]


def test_area_matching_boxes_polygons_and_invalid_areas(spark):
    areas = spark.createDataFrame([
        (1, "square", "box", 0.0, 0.0, 4.0, 4.0, None),
        (2, "square_ring", "polygon", None, None, None, None, "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))"),
        (3, "inverted", "box", 5.0, 0.0, 4.0, 1.0, None),
        (4, "open", "polygon", None, None, None, None, "POLYGON ((0 0, 1 0, 1 1))"),
        (5, "far", "box", 100.0, 10.0, 101.0, 11.0, None),
    ], "area_id bigint, name string, kind string, xmin double, ymin double, xmax double, ymax double, polygon_wkt string")
    df = trips_df(spark, [("A", "POINT (0 0)", "q", "2024-01-01 00:00:00", "s"),
                          ("A", "POINT (4 2)", "q", "2024-01-01 00:00:00", None),
                          ("A", "POINT (2 2)", "q", None, "s"),
                          ("A", "POINT (-0.0001 2)", "q", None, "s"),
                          ("A", "bad", "q", None, "s")])
    counts = {r.area_id: r.trips for r in area_plans.area_trip_counts(df, areas).collect()}
    assert counts == {1: 3, 2: 1, 5: 0}
    weekly = {(r.area_id, r.week): r.trips for r in area_plans.weekly_counts_in_bbox(df, areas).collect()}
    assert weekly == {(1, dt.date(2024, 1, 1)): 2, (1, None): 1}
    avg = {r.area_id: (r.total_trips, r.weeks) for r in area_plans.area_weekly_avg(df, areas).collect()}
    assert avg == {1: (2, 2), 2: (1, 2), 5: (0, 2)}
    assert area_plans.trips_in_area(df, areas, 4).count() == 0
    import json
    bodies = {r.area_id: json.loads(r.body) for r in area_plans.weekly_bbox_bodies(df, areas).collect()}
    assert bodies[1] == {"results": [{"week": None, "average": 1}, {"week": "2024-01-01", "average": 2}]}
    assert bodies[5] == {"results": []}


def test_label_variants(spark):
    df = trips_df(spark, [(r, "p", "q", None, "s") for r in ["Savmora", "SAVMORA", " Savmora", "Savmora", "Other", None]])
    got = sorted((r.normalized, r.spelling, r.rows) for r in T.region_name_variants(df).collect())
    assert got == [("savmora", " Savmora", 1), ("savmora", "SAVMORA", 1), ("savmora", "Savmora", 2)]


def test_week_over_week_needs_the_adjacent_week(spark):
    df = trips_df(spark, [("A", "p", "q", t, "s") for t in
                          ["2024-01-01 10:00:00", "2024-01-08 10:00:00", "2024-01-09 10:00:00", "2024-01-22 10:00:00"]])
    got = {r.week_start: (r.trips, r.prev_trips, r.change) for r in T.region_week_over_week(df).collect()}
    assert got == {dt.date(2024, 1, 1): (1, 0, 1), dt.date(2024, 1, 8): (2, 1, 1), dt.date(2024, 1, 22): (1, 0, 1)}


def test_literal_areas_and_filters(spark):
    from routelake.operators.spatial_join import areas_frame, within_box, within_polygon
    df = trips_df(spark, [("A", "POINT (0 0)", "q", "2024-01-01 00:00:00", "s"),
                          ("A", "POINT (1 1)", "q", "2024-01-01 00:00:00", "s"),
                          ("A", "POINT (5 5)", "q", "2024-01-01 00:00:00", "s"),
                          ("A", "bad", "q", "2024-01-01 00:00:00", "s")])
    areas = areas_frame(spark, boxes={1: (0, 0, 2, 2)}, polygons={2: "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))"})
    counts = {r.area_id: r.trips for r in area_plans.area_trip_counts(df, areas).collect()}
    assert counts == {1: 2, 2: 1}
    from routelake.functions.spatial import parse_point
    points = df.withColumn("p", parse_point("origin_coord"))
    assert within_box(points, "p", 0, 0, 2, 2).count() == 2
    assert within_polygon(points, "p", "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))").count() == 1
    assert within_polygon(points, "p", "POLYGON ((0 0, 2 0, 2 2))").count() == 0


def test_source_quality_report_counts_each_rule(spark):
    late = LANDED + dt.timedelta(days=5)
    df = spark.createDataFrame([
        ("A", "POINT (1 1)", "POINT (2 2)", "2024-01-01 00:00:00", "x", "f", LANDED),
        (None, "bad", "POINT (2 2)", "n/a", "x", "f", LANDED),
        ("A", "POINT (1 1)", "POINT (2 2)", "2023-12-20 00:00:00", "y", "g", late),
    ], LANDING)
    got = {r.datasource: tuple(r)[1:] for r in T.source_quality_report(df).collect()}
    assert got == {"x": (2, 1, 1, 0, 1, 1, 0), "y": (1, 0, 0, 0, 0, 1, 1)}


def test_weekly_avg_in_one_literal_area(spark):
    df = trips_df(spark, [("A", "POINT (1 1)", "q", "2024-01-01 10:00:00", "s"),
                          ("A", "POINT (2 2)", "q", "2024-01-08 10:00:00", "s"),
                          ("B", "POINT (0 0)", "q", "2024-01-15 10:00:00", None),
                          ("B", "POINT (9 9)", "q", "bad", "s")])
    box = area_plans.weekly_avg_in(df, bbox=(0, 0, 2, 2)).collect()[0]
    assert (box.total_trips, box.weeks, box.avg_trips) == (2, 4, 0.5)
    ring = area_plans.weekly_avg_in(df, polygon="POLYGON ((0 0, 3 0, 3 3, 0 3, 0 0))").collect()[0]
    assert ring.total_trips == 2
    region = area_plans.weekly_avg_in(df, region="B").collect()[0]
    assert (region.total_trips, region.weeks) == (1, 4)
    with pytest.raises(ValueError):
        area_plans.weekly_avg_in(df)


def test_region_form_equals_iso_weekly_average(spark):
    from routelake.sources.landing import load_trips
    from tests.conftest import data_dir
    trips = load_trips(spark, data_dir("sf0.001"))
    iso = {r.region: r.avg_trips for r in T.region_weekly_avg(trips, week_key="iso").collect()}
    for region in ("Savmora", "Braino"):
        assert area_plans.weekly_avg_in(trips, region=region).collect()[0].avg_trips == pytest.approx(iso[region])


def test_distance_is_the_same_both_ways_and_needs_two_valid_points(spark):
    ends = [("POINT (0 0)", "POINT (90 0)"), ("POINT (10 50)", "POINT (10 50)"), ("POINT (0 90)", "POINT (33 -90)"),
            ("POINT (181 0)", "POINT (0 0)"), ("junk", "POINT (0 0)"), (None, None)]
    there = T.trip_distances(trips_df(spark, [("A", a, b, None, "s") for a, b in ends])).collect()
    back = T.trip_distances(trips_df(spark, [("A", b, a, None, "s") for a, b in ends])).collect()
    quarter = 6371.0088 * math.pi / 2  # a quarter of the equator; pole to pole is twice as far
    assert [(r.region, r.datasource, r.trips) for r in there] == [("A", "s", 3)]
    assert there[0].total_km == pytest.approx(3 * quarter) and there[0].avg_km == pytest.approx(quarter)
    assert back[0].total_km == pytest.approx(there[0].total_km)


def test_forecast_learns_weekday_means_from_earlier_trips_only(spark):
    first, day = dt.date(2024, 3, 4), dt.timedelta(days=1)
    # Region A has a trip for every weekday number; a region without a name has one trip, long before.
    rows = [("A", "p", "q", f"{first - n * day} 10:00:00", "s") for n in range(1, 85) for _ in range((first - n * day).isoweekday())]
    rows.append((None, "p", "q", f"{first - 80 * day} 10:00:00", "s"))
    later = [("A", "p", "q", f"{first + 2 * day} 08:00:00", "s")] * 9 + [("new", "p", "q", f"{first} 08:00:00", "s")]

    def forecast(trips):
        return {(r.region, r.day): (r.trips, r.predicted) for r in T.forecast_region_trips(trips_df(spark, trips), first, 14).collect()}

    before, after = forecast(rows), forecast(rows + later)
    assert before.keys() == after.keys() == {(region, first + n * day) for region in ("A", None) for n in range(14)}
    assert all(own == (0, d.isoweekday()) for (region, d), own in before.items() if region)
    assert {k: v[1] for k, v in before.items()} == {k: v[1] for k, v in after.items()}
    assert after["A", first + 2 * day][0] == 9
    assert T.forecast_region_trips(trips_df(spark, []), first).count() == 0
