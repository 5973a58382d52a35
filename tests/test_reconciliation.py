"""Zone and borough forecasts that add up."""

import datetime as dt
from collections import defaultdict

import pytest

from hourcast.config import DemandConfig
from hourcast.operators import reconciliation as rec
from hourcast.plans import jobs
from hourcast.plans.reconciliation import run_reconciliation
from hourcast.sources import read_feature_store, read_table

H = [dt.datetime(2019, 10, 1, h) for h in range(3)]
ZONES = "hour_start timestamp_ntz, location_id int, borough string, demand long, prediction double, error_variance double"
BOROUGHS = "hour_start timestamp_ntz, borough string, borough_prediction double, borough_error_variance double"


def test_less_reliable_forecasts_move_more(spark):
    # Made-up forecasts: a gap of 4, forecasts without any error, and an hour without a borough forecast.
    zones = [(H[0], 1, "North", 3, 2.0, 1.0), (H[0], 2, "North", 5, 4.0, 2.0), (H[1], 1, "North", 1, 1.5, 0.0), (H[2], 1, "North", 1, 1.0, 1.0)]
    boroughs = [(H[0], "North", 10.0, 1.0), (H[1], "North", 9.0, 0.0), (H[0], "East", 1.0, 1.0)]
    got = rec.reconcile(spark.createDataFrame(zones, ZONES), spark.createDataFrame(boroughs, BOROUGHS))
    assert {(r.hour_start, r.location_id): (r.reconciled, r.reconciled_borough) for r in got.collect()} == {
        (H[0], 1): (3.0, 9.0), (H[0], 2): (6.0, 9.0), (H[1], 1): (1.5, 1.5)}


def test_locations_without_earlier_rows_get_the_overall_variance(spark):
    scored = spark.createDataFrame([(1, 2, 1.0), (1, 5, 2.0), (2, 4, 4.0)], "location_id int, demand long, prediction double")
    known = rec.error_variances(scored, "location_id", "v")
    got = rec.with_variance(spark.createDataFrame([(1,), (2,), (3,)], "location_id int"), known, "location_id", "v")
    assert {r.location_id: r.v for r in got.collect()} == {1: 5.0, 2: 0.0, 3: pytest.approx(10 / 3)}


def test_a_runs_forecasts_add_up(spark, sf0001, scratch):
    cfg, paths = DemandConfig(max_iter=2), jobs.StagePaths(scratch)
    jobs.run_ingest(spark, *jobs.input_paths(sf0001), paths)
    jobs.run_features(spark, paths)
    jobs.run_train(spark, paths, cfg)
    jobs.run_score(spark, paths, cfg)
    rows = run_reconciliation(spark, paths, cfg).collect()
    hours = defaultdict(set)
    for r in read_feature_store(spark, paths.features).collect():
        hours[r.borough].add(r.hour_start)
    forecast = {(b, h) for b, of in hours.items() for h in sorted(of)[24:]}  # a borough's first 24 hours have no features
    stored = {(r.location_id, r.hour_start): r for r in read_table(spark, paths.predictions).collect() if (r.borough, r.hour_start) in forecast}
    assert len(rows) == len(stored) > 0
    sums = defaultdict(float)
    for r in rows:
        assert r.prediction == stored[r.location_id, r.hour_start].prediction
        sums[r.borough, r.hour_start] += r.reconciled
    assert all(sums[r.borough, r.hour_start] == pytest.approx(r.reconciled_borough) for r in rows)
