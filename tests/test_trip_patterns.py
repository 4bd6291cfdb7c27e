"""Cleansing, overlaps, level shifts, hot spots and map tiles on small trips made up for the tests."""

import datetime as dt
import itertools
import random

import numpy as np

from routelake.plans.cleansing import cleanse_trips
from routelake.plans.density import departure_hot_spots, map_tile_counts
from routelake.plans.levels import period_starts, region_level_shifts
from routelake.plans.overlap import source_overlap
from routelake.schemas import LANDING

LANDED = dt.datetime(2024, 1, 2, 3)


def trips(spark, rows):
    """Trips from (region, origin, destination, time, datasource)."""
    return spark.createDataFrame([(*row, "f", LANDED) for row in rows], LANDING)


def point(lon, lat):
    return f"POINT ({lon} {lat})"


def test_cleansed_trips_take_the_usual_spelling_and_count_their_lines(spark, scratch):
    a, b, at = point(1, 2), point(3, 4), "2024-01-01 09:00:05"
    rows = [("Ost", a, b, at, "app"), ("ost ", "point(1.0 2)", b, at, " APP"), ("OST", a, b, at, None), ("Ost", a, b, at, "App"),
            ("west", a, b, at, "app"), ("WEST", a, b, at, "app"), (None, a, b, at, "app"), ("ost", a, "POINT EMPTY", at, "app")]
    got = {tuple(r)[:2] + (r.origin.lon, r.datetime.second, r.lines) for r in cleanse_trips(trips(spark, rows), scratch).collect()}
    assert got == {("Ost", "app", 1.0, 5, 3), ("Ost", None, 1.0, 5, 1), ("WEST", "app", 1.0, 5, 2)}
    aside = spark.read.parquet(f"{scratch}/checked").where("status = 'rejected'")
    assert sorted(r.reasons for r in aside.collect()) == [["destination_invalid"], ["region_missing"]]


def test_overlap_needs_both_ends_and_the_time_to_be_near(spark):
    near = 0.0008  # about 90 m northwards
    rows = [("A", point(180, 10), point(5, 5), "2024-01-01 23:59:00", "x"),
            ("A", point(180, 10), point(5, 5), "2024-01-01 23:59:00", "x"),
            ("B", point(-180, 10 + near), point(5, 5 - near), "2024-01-02 00:01:00", " Y"),
            ("B", point(-180, 10 + near), point(5, 5 - near), "2024-01-02 00:01:01", "z"),
            ("B", point(180, 10), point(5, 5 + 2 * near), "2024-01-01 23:59:00", "z"),
            ("C", point(10, 90), point(0, 0), "2024-01-01 12:00:00", "y"), ("C", point(-170, 90), point(0, 0), "2024-01-01 12:00:00", "z"),
            ("C", point(10, 90), point(0, 0), "2024-01-01 12:00:00", None), ("C", point(10, 90), point(0, 0), "noon", "x")]
    got = {tuple(r) for r in source_overlap(trips(spark, rows)).collect()}
    assert got == {("x", "y", 2, 2), ("y", "x", 2, 1), ("y", "z", 2, 2), ("z", "y", 3, 2)}


def test_overlap_parses_each_trip_once(spark):
    found = source_overlap(trips(spark, [("A", point(1, 2), point(5, 5), "2024-01-01 12:00:00", "x")]))
    assert "regexp_extract" not in found._jdf.queryExecution().optimizedPlan().toString()


def cost(levels, starts, penalty):
    return sum(penalty + levels[a:b].var() * (b - a) for a, b in itertools.pairwise([*starts, len(levels)]))


def test_periods_cost_least_of_all_divisions():
    rng = np.random.default_rng(2)
    for size in (1, 2, 9, 9, 9):
        levels = rng.normal(size=size) + rng.integers(0, 2, size).cumsum() * 3
        found = period_starts(levels, 2.0)
        every = [(0, *cuts) for n in range(size) for cuts in itertools.combinations(range(1, size), n)]
        assert np.isclose(cost(levels, found, 2.0), min(cost(levels, starts, 2.0) for starts in every))


def test_a_lasting_change_splits_a_region_and_weeks_without_trips_count(spark):
    monday = dt.date(2024, 1, 1)
    weekly = {"A": [30] * 5 + [90] * 5, None: [0] * 9 + [3]}
    rows = [(region, None, None, f"{monday + dt.timedelta(weeks=week)} 08:00:00", None)
            for region, counts in weekly.items() for week, n in enumerate(counts) for _ in range(n)]
    rows += [("later", None, None, "2024-06-01 08:00:00", None), ("A", None, None, None, None)]
    got = region_level_shifts(trips(spark, rows), monday, weeks=10).collect()
    day = lambda week: monday + dt.timedelta(weeks=week)
    assert {tuple(r) for r in got} == {("A", day(0), day(4), 30.0), ("A", day(5), day(9), 90.0), (None, day(0), day(9), 0.3)}


def test_tiles_add_up_to_the_tile_around_them(spark):
    rng = random.Random(3)
    rows = [("A", point(rng.uniform(-180, 180), rng.uniform(-90, 90)), point(rng.choice([180, -180, 0]), rng.choice([85, -85, 86, 0])), None, None)
            for _ in range(300)]
    got = {(r.zoom, r.x, r.y): (r.starts, r.ends) for r in map_tile_counts(trips(spark, rows), max_zoom=5).collect()}
    for zoom in range(5):
        inner = {}
        for (z, x, y), (starts, ends) in got.items():
            if z == zoom + 1:
                held = inner.get((zoom, x // 2, y // 2), (0, 0))
                inner[zoom, x // 2, y // 2] = held[0] + starts, held[1] + ends
        assert inner == {tile: counts for tile, counts in got.items() if tile[0] == zoom}


def test_a_busy_surrounding_is_a_hot_spot_and_even_trips_have_none(spark):
    cells = [(x, y) for x in range(12) for y in range(12)]
    busy = {(x, y) for x in (5, 6, 7) for y in (5, 6, 7)}
    rows = [("A", point((x + 0.5) / 64, (y + 0.5) / 64), None, None, None) for x, y in cells for _ in range(9 if (x, y) in busy else 1)]
    got = {(r.x, r.y): r.trips for r in departure_hot_spots(trips(spark, rows)).collect()}
    assert got[6, 6] == 9 and set(got) >= busy and (0, 0) not in got and (11, 11) not in got
    even = trips(spark, [("A", point(x / 64, y / 64), None, None, None) for x, y in cells])
    assert departure_hot_spots(even).count() == departure_hot_spots(even.limit(1)).count() == departure_hot_spots(even.limit(0)).count() == 0
