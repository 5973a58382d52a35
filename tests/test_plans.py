"""Physical plans: pushdown, pruning, shuffles, no Python evaluation."""

import re

import pytest

from hourcast.plans import evaluation, features, forecasts, trips, zones
from tests.conftest import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

QUERIES = [trips.clean_trips, trips.rejected_trips, trips.cleaning_rule_counts, zones.join_zones,
           
           features.demand_features, features.split_by_time, evaluation.metrics_by_zone,
           evaluation.sort_boroughs, forecasts.forecast_vs_actual, forecasts.latest_forecast_per_zone_hour]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_the_plan(spark, sf0001, query):
    plan = plan_text(query(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_features_add_one_shuffle_by_location(spark, sf0001):
    plan = plan_text(features.demand_features(spark, sf0001))
    shuffles = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan)
    assert len(shuffles) == 2
    assert any(s.startswith("location_id") and "_groupingexpression" not in s for s in shuffles)
    assert plan.count("Window") >= 1 and plan.count("Sort [") <= 1 + plan.count("SortMergeJoin")


def test_scoring_period_filter_reaches_the_feature_store(spark, sf0001, scratch):
    from hourcast.operators import features as feat
    from hourcast.sources import read_feature_store, write_feature_store
    from hourcast.plans.common import features as feature_rows
    write_feature_store(feature_rows(spark, sf0001), f"{scratch}/store")
    plan = plan_text(feat.since(read_feature_store(spark, f"{scratch}/store"), "2019-10-01 00:00:00"))
    assert "GreaterThanOrEqual(hour_start,2019-10-01T00:00)" in plan
