"""Edge cases of the column functions: trip time, calendar keys, points, rings, time of day."""

# The trip rows and texts in these tests are made up for the tests, malformed values included.

import datetime as dt

from pyspark.sql import functions as F

from routelake.functions import (calendar_year, grid_index, in_box, iso_week, iso_year,
                                 normalize_label, normalize_time_of_day, parse_point, parse_ring,
                                 parse_trip_time, point_in_ring, time_of_day, to_minute, valid_point,
                                 week_start)


def one_col(spark, values, name="t", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_trip_time_rejects_malformed_text(spark):
    texts = ["2024-09-02 17:45:42", "n/a", "2024-10-12T06:10:21", "2024-10-25", "23/02/2025 18:00:51",
             "2025-02-30 20:01:21", "2024-09-22 16:30:28.000", "2024-09-02 24:00:00", "2024-09-02 10:00:60",
             "2024-9-02 01:02:03", " 2024-09-02 17:45:42", "2024-09-02 17:45:42\n", None]
    got = [r[0] for r in one_col(spark, texts).select(parse_trip_time("t")).collect()]
    assert got[0] == dt.datetime(2024, 9, 2, 17, 45, 42)
    assert got[1:] == [None] * (len(texts) - 1)


def test_minute_cut_and_time_of_day_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Prague")
    try:
        df = one_col(spark, ["2025-03-30 02:30:10", "2018-03-25 02:30:10", "2024-10-27 02:59:59"])
        ts = parse_trip_time("t")
        rows = df.select(to_minute(ts).alias("m"), time_of_day(ts).alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.h for r in rows] == ["02:30", "02:30", "02:59"]
    assert rows[0].m == dt.datetime(2025, 3, 30, 2, 30)


def test_minute_cut_drops_seconds_without_rounding(spark):
    df = one_col(spark, ["2024-01-01 09:03:01", "2024-01-01 09:03:59", "2024-01-01 09:04:00"])
    got = [r[0] for r in df.select(time_of_day(parse_trip_time("t"))).collect()]
    assert got == ["09:03", "09:03", "09:04"]


def test_calendar_and_iso_keys_at_year_end(spark):
    df = one_col(spark, ["2018-01-01 00:00:00", "2018-12-31 12:00:00", "2019-01-01 00:00:00",
                         "2024-12-30 08:00:00", "2024-12-23 08:00:00"])
    ts = parse_trip_time("t")
    rows = df.select(calendar_year(ts).alias("y"), iso_week(ts).alias("w"), iso_year(ts).alias("iy")).collect()
    assert [(r.y, r.w) for r in rows] == [(2018, 1), (2018, 1), (2019, 1), (2024, 1), (2024, 52)]
    assert [r.iy for r in rows] == [2018, 2019, 2019, 2025, 2024]


def test_week_start_is_monday_on_or_before(spark):
    df = one_col(spark, ["2024-01-07 23:59:59", "2024-01-08 00:00:00"])
    got = [r[0] for r in df.select(week_start(parse_trip_time("t"))).collect()]
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 8)]


def test_parse_point_variants_and_failures(spark):
    texts = ["POINT (1.5 2)", "point(-1e1  +.5)", "  POINT  ( 007.50 -3 ) ", "POINT (1.0 2.0)",
             "POINT EMPTY", "POINT (1,2)", "POINT (1 2 3)", "POINT (9.37)", "", None]
    rows = one_col(spark, texts).select(parse_point("t").alias("p")).collect()
    points = [None if r.p is None else (r.p.lon, r.p.lat) for r in rows]
    assert points[:4] == [(1.5, 2.0), (-10.0, 0.5), (7.5, -3.0), (1.0, 2.0)]
    assert points[4:] == [None] * 6


def test_valid_point_checks_ranges(spark):
    df = one_col(spark, ["POINT (180 90)", "POINT (180.5 0)", "POINT (0 -90.1)", "POINT (1e999 0)", "bad"])
    got = [r[0] for r in df.select(valid_point(parse_point("t"))).collect()]
    assert got == [True, False, False, False, False]


def test_time_of_day_text_normalisation(spark):
    texts = ["9:03", "23:59", "25:00", "24:00", "12:60", "09:03:00", "noon", "", " 7:05 ", "123:00"]
    got = [r[0] for r in one_col(spark, texts).select(normalize_time_of_day("t")).collect()]
    assert got == ["09:03", "23:59", None, None, None, None, None, None, "07:05", None]


def test_normalize_label_trims_and_lowercases(spark):
    got = [r[0] for r in one_col(spark, ["  VELÄNGEN ", "Velängen", "\tx\t"]).select(normalize_label("t")).collect()]
    assert got == ["velängen", "velängen", "x"]


def test_ring_parsing_requires_one_closed_ring(spark):
    texts = ["POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))", "POLYGON ((10 50, 11 50, 11 51))",
             "POLYGON ((0 0, 4 0, 4 4, 0 0), (1 1, 2 1, 2 2, 1 1))", "POLYGON ((0 0, 4 0, 4 4, 0 4))", None]
    got = [r[0] for r in one_col(spark, texts).select(parse_ring("t")).collect()]
    assert got[0] is not None and len(got[0]) == 5
    assert got[1:] == [None, None, None, None]


def _inside(spark, ring_wkt, points):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in points], "x double, y double")
    return [r[0] for r in df.select(point_in_ring(F.struct(F.col("x").alias("lon"), F.col("y").alias("lat")),
                                                  parse_ring(F.lit(ring_wkt)))).collect()]


def test_polygon_excludes_boundary_box_includes_it(spark):
    square = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))"
    pts = [(0, 0), (4, 2), (2, 2)]
    assert _inside(spark, square, pts) == [False, False, True]
    df = spark.createDataFrame([(float(x), float(y)) for x, y in pts], "x double, y double")
    p = F.struct(F.col("x").alias("lon"), F.col("y").alias("lat"))
    assert [r[0] for r in df.select(in_box(p, 0, 0, 4, 4)).collect()] == [True, True, True]


def test_concave_ring(spark):
    ring = "POLYGON ((0 0, 4 0, 4 2, 2 2, 2 4, 0 4, 0 0))"
    inside = [(1, 1), (1, 2), (3, 1)]
    outside = [(3, 3), (0, 0), (2, 3), (3, 2), (-1, 2)]
    assert _inside(spark, ring, inside + outside) == [True] * 3 + [False] * 5


def test_slanted_edges_with_binary_fractions(spark):
    triangle = "POLYGON ((0 0, 4 0, 0 4, 0 0))"
    # (2, 2) lies on the slanted edge, (1.5, 1.5) inside, (2.5, 2) outside.
    assert _inside(spark, triangle, [(2, 2), (1.5, 1.5), (2.5, 2)]) == [False, True, False]


def test_negative_grid_cells(spark):
    df = one_col(spark, [-0.125, 0.125, -0.25, 0.0], "v", "double")
    assert [r[0] for r in df.select(grid_index("v", 0.25)).collect()] == [-1, 0, -1, 0]
