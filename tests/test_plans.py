"""Physical plans keep the properties the design relies on at scale."""

import pytest

from routelake.plans import jobs
from tests.conftest import data_dir

DATA = data_dir("sf0.001")


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_deliveries_are_a_broadcast_semi_join(spark):
    plan = executed_plan(jobs.route_counts(spark, DATA))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = jobs.regions_for_source(spark, DATA)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<region:string,datasource:string,source_file:string,landed_at:timestamp>" in plan
    assert "EqualTo(datasource,tram_pass)" in plan


def test_week_divisor_reuses_the_weekly_shuffle(spark):
    plan = executed_plan(jobs.region_weekly_avg(spark, DATA))
    assert "ReusedExchange" in plan


@pytest.mark.parametrize("name", ["weekly_counts_in_bbox", "weekly_counts_in_polygon", "area_trip_counts",
                                  "area_flows", "weekly_route_avg_in_polygon"])
def test_area_matching_is_an_equi_join_without_products(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, DATA))
    assert "BroadcastHashJoin" in plan
    for product in ("BroadcastNestedLoopJoin", "CartesianProduct"):
        assert product not in plan


@pytest.mark.parametrize("name", ["busiest_routes_per_region", "region_source_switches"])
def test_top_n_per_group_limits_before_the_shuffle(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, DATA))
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("name", ["route_counts", "region_weekly_avg", "weekly_counts_in_bbox", "dominant_source",
                                  "quarantine_reason_counts", "landing_file_report", "similar_trips",
                                  "upsert_routes", "approx_distinct_routes"])
def test_core_questions_run_no_python(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, DATA))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_point_parse_is_not_repeated_by_pushed_filters(spark):
    plan = executed_plan(jobs.weekly_counts_in_bbox(spark, DATA))
    trip_side = [line for line in plan.split("\n") if "origin_coord" in line and "regexp_extract" in line]
    assert trip_side and max(line.count("regexp_extract") for line in trip_side) <= 3


def test_cluster_features_parse_each_point_once(spark, monkeypatch):
    from routelake.plans import trips
    kept, cut = [], trips.cut_lineage
    monkeypatch.setattr(trips, "cut_lineage", lambda df: cut(kept.append(df) or df))
    jobs.similar_trip_clusters(spark, DATA)
    plan = kept[0]._jdf.queryExecution().optimizedPlan().toString()
    assert 2 <= plan.count("regexp_extract") <= 6
