"""The single-call relational operators on built rows with NULLs and ties."""

# The trip rows and texts in these tests are made up for the tests, malformed values included.

import datetime as dt

from pyspark.sql import functions as F

from routelake.operators.keys import row_key, with_load_time, with_row_id
from routelake.operators.relational import (count_distinct_tuples, preview, semi_join, top_k_by_count,
                                            top_n_per_group)


def test_semi_join_null_key_matches_nothing(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k string, v int")
    keys = spark.createDataFrame([("a",), (None,)], "k string")
    assert [r.v for r in semi_join(df, keys, ["k"]).collect()] == [1]


def test_distinct_tuples_count_null_holding_tuples(spark):
    df = spark.createDataFrame([(1, None), (1, None), (None, None), (2, 3)], "a int, b int")
    assert count_distinct_tuples(df, ["a", "b"]).first()[0] == 3
    assert df.select(F.countDistinct("a", "b")).first()[0] == 1


def test_top_k_breaks_ties_by_key_with_null_last(spark):
    df = spark.createDataFrame([(k,) for k in ["b", "a", None, None, "c", "c"]], "k string")
    assert [(r.k, r.n) for r in top_k_by_count(df, "k", 3, "n").collect()] == [("c", 2), (None, 2), ("a", 1)]


def test_top_n_per_group_numbers_rows_in_order(spark):
    df = spark.createDataFrame([("x", 5), ("x", 9), ("x", 7), ("y", 1), (None, 4)], "g string, v int")
    got = sorted((r.g or "", r.v, r.rank) for r in top_n_per_group(df, ["g"], [F.desc("v")], 2).collect())
    assert got == [("", 4, 1), ("x", 7, 2), ("x", 9, 1), ("y", 1, 1)]


def test_preview_takes_the_first_rows_of_a_total_order(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(10)], "a int, b int")
    assert [r.b for r in preview(df, 4, [F.asc("a"), F.desc("b")]).collect()] == [9, 6, 3, 0]


def test_row_keys_separate_null_positions_and_load_time_stamps(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None)], "x string, y string")
    keys = [r.id for r in with_row_id(df, ["x", "y"]).collect()]
    assert keys[0] == keys[2] and keys[0] != keys[1] and all(len(k) == 64 for k in keys)
    at = dt.datetime(2024, 1, 1, 3, 0)
    stamped = with_load_time(df, at).select("created_at").distinct().collect()
    assert [r.created_at for r in stamped] == [at]
    assert with_load_time(df).where(F.col("created_at").isNull()).count() == 0
    assert df.select(row_key(["x"]).alias("k")).distinct().count() == 2


def test_row_keys_keep_every_digit_of_times_in_any_session_time_zone(spark):
    df = spark.sql("SELECT timestamp_micros(1700000000000001 + id) AS at, "
                   "timestamp_ntz '2024-03-31 02:30:00' + make_dt_interval(0, 0, 0, id / 1000000) AS clock FROM range(3)")
    found = []
    try:
        for zone in ("UTC", "Asia/Kathmandu", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found += [df.select(row_key([name]).alias("key")).toPandas()["key"].tolist() for name in ("at", "clock")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[:2] == found[2:4] == found[4:] and all(len(set(keys)) == 3 for keys in found)
