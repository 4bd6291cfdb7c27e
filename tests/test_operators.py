"""Sketches, components, clustering and merges checked against brute force on built rows."""

# The trip rows and texts in these tests are made up for the tests, malformed values included.

import datetime as dt
import math
import random
from collections import Counter


from routelake.operators.components import grid_components
from routelake.operators.merge import apply_changes, change_versions, rows_since
from routelake.operators.sketches import frequent_items
from routelake.plans import trips as T
from routelake.schemas import LANDING, ROUTES


def test_frequent_items_bounds_with_a_hot_key(spark):
    rnd = random.Random(1)
    # A third of the rows share one route; the rest spread over many.
    keys = ["hot"] * 4000 + [f"k{rnd.randint(0, 40)}" for _ in range(4000)] + [f"rare{i}" for i in range(4000)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k, "d") for k in keys], "o string, d string").repartition(7)
    n = len(keys)
    support, error = 0.01, 0.005
    got = {r.o: r.c for r in frequent_items(df, ["o", "d"], support, error, "c").collect()}
    exact = Counter(keys)
    for k, f in exact.items():
        if f >= support * n:
            assert k in got
        if f < (support - error) * n:
            assert k not in got
    for k, est in got.items():
        assert exact[k] - error * n <= est <= exact[k]


def test_frequent_items_lose_little_over_many_batches(spark):
    # Thirty batches of one partition, each with more rare items than there are counters.
    df = spark.range(0, 300_000, 1, 1).selectExpr("if(id % 10 = 0, 'hot', string(id)) AS o")
    assert [(r.o, r.c >= 29_998) for r in frequent_items(df, ["o"], 0.05, 0.001, "c").collect()] == [("hot", True)]


def _trips(spark, rows):
    landed = dt.datetime(2024, 1, 2)
    return spark.createDataFrame([r + ("f", landed) for r in rows], LANDING)


def test_approx_distinct_routes_within_five_percent(spark):
    rnd = random.Random(2)
    rows = [("A", f"POINT ({rnd.randint(0, 3000)} 1)", "POINT (2 2)", None, "s") for _ in range(20000)]
    rows += [("B", None, "POINT (2 2)", None, "s")]
    rows += [("C", f"POINT ({i} 1)", "POINT (2 2)", None, "s") for i in range(11)] * 2
    rows += [(None, f"POINT ({i} 1)", "POINT (2 2)", None, "s") for i in range(3)]
    df = _trips(spark, rows)
    exact = len({r[1] for r in rows if r[0] == "A"})
    got = {r.region: r.approx_routes for r in T.approx_distinct_routes(df).collect()}
    assert abs(got["A"] - exact) <= 0.05 * exact
    assert got["B"] == 0
    # Small groups are counted exactly.
    assert got["C"] == 11 and got[None] == 3


def test_departure_quantiles_rank_within_one_percent(spark):
    rnd = random.Random(3)
    minutes = [rnd.choice([480, 481, 482, 1020]) if rnd.random() < 0.5 else rnd.randint(0, 1439) for _ in range(5000)]
    rows = [("A", "p", "q", f"2024-01-01 {m // 60:02d}:{m % 60:02d}:00", "s") for m in minutes]
    got = T.approx_departure_quantiles(_trips(spark, rows)).collect()[0]
    ordered = sorted(minutes)
    n = len(ordered)
    for q, value in ((0.5, got.p50), (0.9, got.p90)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, m in enumerate(ordered) if m == value]
        assert ranks, "estimate must be a value of the data"
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def _union_find_components(nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in nodes:
        for b in nodes:
            if a[:2] == b[:2] and a < b and all(abs(x - y) <= 1 for x, y in zip(a[2:], b[2:])):
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb, key=lambda t: t)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members)[2:] for members in groups.values() for n in members}


def test_grid_components_match_union_find(spark):
    rnd = random.Random(4)
    nodes = set()
    for _ in range(300):
        region = rnd.choice(["A", "B", None])
        nodes.add((region, rnd.randint(0, 1), rnd.randint(0, 6), rnd.randint(0, 6), rnd.randint(0, 2), rnd.randint(0, 2)))
    # A long chain exercises many propagation rounds.
    nodes |= {("C", 0, i, 0, 0, 0) for i in range(40)}
    df = spark.createDataFrame(sorted(nodes, key=str), "region string, hour int, ox bigint, oy bigint, dx bigint, dy bigint")
    labels = grid_components(df, ["region", "hour"], ["ox", "oy", "dx", "dy"])
    got = {(r.region, r.hour) + tuple(r.node): tuple(r.label) for r in labels.collect()}
    key = lambda t: (t[0] is None, t[0] or "", t[1:])
    expected = {}
    for group in {n[:2] for n in nodes}:
        members = [n for n in nodes if n[:2] == group]
        comp = _union_find_components(sorted(members, key=key))
        expected.update(comp)
    assert got == expected


def test_similar_route_components_counts(spark):
    rows = [("A", "POINT (0.1 0.1)", "POINT (1.1 1.1)", "2024-01-01 08:10:00", "s"),
            ("A", "POINT (0.3 0.1)", "POINT (1.1 1.1)", "2024-01-01 08:20:00", "s"),
            ("A", "POINT (0.55 0.1)", "POINT (1.1 1.1)", "2024-01-01 08:30:00", None),
            ("A", "POINT (0.1 0.1)", "POINT (1.1 1.1)", "2024-01-01 09:10:00", "s"),
            ("A", "POINT (5 5)", "POINT (1.1 1.1)", "2024-01-01 08:10:00", "s"),
            ("A", "bad", "POINT (1.1 1.1)", "2024-01-01 08:10:00", "s")]
    got = sorted(tuple(r) for r in T.similar_route_components(_trips(spark, rows)).collect())
    assert got == [("A", 8, 0, 0, 4, 4, 3, 3), ("A", 8, 20, 20, 4, 4, 1, 1), ("A", 9, 0, 0, 4, 4, 1, 1)]


def test_trip_clusters_recover_held_out_blobs(spark):
    from routelake.operators.clustering import assign_clusters, fit_trip_clusters, with_trip_features
    rnd = random.Random(5)
    centres = [((1, 1), (2, 2), 8 * 60), ((10, 10), (11, 11), 8 * 60), ((1, 1), (2, 2), 18 * 60)]

    def sample(label):
        (ox, oy), (dx, dy), m = centres[label]
        j = lambda: rnd.gauss(0, 0.02)
        return (label, {"lon": ox + j(), "lat": oy + j()}, {"lon": dx + j(), "lat": dy + j()},
                int(m + rnd.gauss(0, 10)) % 1440)

    schema = "label int, o struct<lon:double,lat:double>, d struct<lon:double,lat:double>, m int"
    train = spark.createDataFrame([sample(i % 3) for i in range(600)], schema)
    held = spark.createDataFrame([sample(i % 3) for i in range(150)] + [(9, None, None, None)], schema)
    model = fit_trip_clusters(with_trip_features(train, "o", "d", "m"), k=3)
    scored = assign_clusters(with_trip_features(held, "o", "d", "m"), model).collect()
    by_label = {}
    for r in scored:
        by_label.setdefault(r.label, Counter())[r.cluster] += 1
    assert by_label[9] == Counter({-1: 1})
    majority = {label: c.most_common(1)[0] for label, c in by_label.items() if label != 9}
    assert len({cluster for cluster, _ in majority.values()}) == 3
    accuracy = sum(n for _, n in majority.values()) / 150
    assert accuracy >= 0.95


def _routes(spark, rows):
    full = []
    for (rid, trips, created) in rows:
        full.append((rid, "R", {"lon": 1.0, "lat": 2.0}, {"lon": 3.0, "lat": 4.0}, "08:00", trips,
                     created, created.date(), "b1"))
    return spark.createDataFrame(full, ROUTES)


def test_upsert_replaces_inserts_and_refuses_conflicts(spark):
    t0 = dt.datetime(2024, 1, 1)
    target = _routes(spark, [("1", 1, t0), ("2", 2, t0), ("4", 4, t0)])
    updates = _routes(spark, [("2", 20, t0), ("2", 20, t0), ("3", 30, t0), ("4", 40, t0), ("4", 41, t0),
                              ("5", None, t0)])
    merged, rejected = apply_changes(target, updates)
    got = {r.id: r.trips for r in merged.collect()}
    assert got == {"1": 1, "2": 20, "3": 30, "4": 4, "5": None}
    assert [r.id for r in rejected.collect()] == ["4"]
    again, _ = apply_changes(merged, updates)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    versions = {r.id: (r.versions, r.rows) for r in change_versions(updates).collect()}
    assert versions["2"] == (1, 2) and versions["4"] == (2, 2)


def test_rows_since_mark_and_empty_target(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    target = _routes(spark, [("1", 1, t0)])
    source = _routes(spark, [("a", 1, t0), ("b", 1, t1), ("b", 1, t1)])
    assert sorted(r.id for r in rows_since(source, target, "created_at").collect()) == ["b", "b"]
    assert rows_since(source, target.limit(0), "created_at").count() == 3


def test_distributed_rank_matches_brute_force(spark):
    from routelake.operators.relational import rank_all, top_with_ties
    rnd = random.Random(6)
    rows = [(i, rnd.randint(0, 20), rnd.choice([None, 1, 2, 3])) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, n int, t int")
    spec = [("n", "desc"), ("t", "desc_nulls_first")]
    got = {r.id: r.rank for r in rank_all(df, spec, partitions=5).collect()}

    def key(r):
        return (-r[1], 0 if r[2] is None else 1, -(r[2] or 0))

    expected = {r[0]: 1 + sum(1 for o in rows if key(o) < key(r)) for r in rows}
    assert got == expected
    best = min(key(r) for r in rows)
    assert sorted(r.id for r in top_with_ties(df, spec).collect()) == sorted(r[0] for r in rows if key(r) == best)


def test_rank_does_not_depend_on_partitioning(spark):
    from routelake.operators.relational import rank_all
    rnd = random.Random(8)
    df = spark.createDataFrame([(i, rnd.randint(0, 9), rnd.choice([None, 1, 2])) for i in range(300)],
                               "id int, n int, t int")
    spec = [("n", "desc"), ("t", "desc_nulls_first")]
    small = {r.id: r.rank for r in rank_all(df, spec).collect()}
    spread = {r.id: r.rank for r in rank_all(df, spec, partitions=7).collect()}
    assert small == spread
