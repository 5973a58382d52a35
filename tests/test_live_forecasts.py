"""Forecasts as they would have been made live."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hourcast.config import DemandConfig
from hourcast.operators import model as mdl
from hourcast.operators.arrivals import known_features
from hourcast.plans import jobs, live
from hourcast.plans.model import forecast_hours
from hourcast.sources import read_table

HOUR = dt.timedelta(hours=1)
HOURLY = "hour_start timestamp_ntz, location_id int, borough string, zone string, demand long"


def test_inputs_use_only_what_had_arrived(spark):
    # Made-up trips: most records arrive within two hours, some days later, and some exactly on the hour.
    r, start = random.Random(3), dt.datetime(2019, 10, 1)
    trips = []
    for _ in range(500):
        pickup = start + dt.timedelta(minutes=15 * r.randrange(60 * 4))
        trips.append((r.choice([1, 1, 2]), pickup, pickup + dt.timedelta(minutes=r.choice([0, 15, 30, 60, 90, 3000]))))
    wanted = [(place, start + n * HOUR) for place in (1, 2, 3) for n in range(70)]
    got = {(x.location_id, x.hour_start): (x.lag_1h, x.lag_24h, x.rolling_avg_3h) for x in known_features(
        spark.createDataFrame(trips, "location_id int, pickup_ts timestamp_ntz, received_ts timestamp_ntz"),
        spark.createDataFrame(wanted, "location_id int, hour_start timestamp_ntz")).collect()}
    want = {}
    for place, hour in wanted:
        counts = {}
        for p, pickup, received in trips:
            if p == place and pickup < hour and received < hour:
                counts[pickup.replace(minute=0)] = counts.get(pickup.replace(minute=0), 0) + 1
        series = [counts[h] for h in sorted(counts)]
        if len(series) >= 24:
            want[place, hour] = (series[-1], series[-24], sum(series[-3:]) / 3)
    assert got == want and len({place for place, _ in want}) == 2


@pytest.fixture(scope="module")
def run(spark, sf0001, tmp_path_factory):
    cfg, paths = DemandConfig(max_iter=2), jobs.StagePaths(str(tmp_path_factory.mktemp("run")))
    jobs.run_ingest(spark, *jobs.input_paths(sf0001), paths)
    jobs.run_features(spark, paths)
    jobs.run_train(spark, paths, cfg)
    jobs.run_score(spark, paths, cfg)
    return paths


def test_equal_inputs_give_equal_scores(spark, run):
    report = live.run_score_as_known(spark, run)
    known = read_table(spark, f"{run.root}/predictions_as_known")
    inputs = ["lag_1h", "lag_24h", "rolling_avg_3h"]
    then = read_table(spark, run.features).select("location_id", "hour_start", *[F.col(c).alias(f"full_{c}") for c in inputs])
    same = known.join(then, ["location_id", "hour_start"]).filter(" AND ".join(f"{c} = full_{c}" for c in inputs))
    assert not same.isEmpty() and same.filter("prediction <> hindsight_prediction").isEmpty()
    assert report.rows == known.count() <= read_table(spark, run.predictions).count()


def test_a_backtest_repeats_the_next_day_forecasts(spark, run):
    # Made-up series: location 1 in every hour, 2 in every third hour, 3 without a name, 4 too short.
    start, first, last = dt.datetime(2019, 9, 20), dt.date(2019, 10, 1), dt.date(2019, 10, 3)
    rows = [(start + n * HOUR, 1, "A", "a", n % 5 + 1) for n in range(320)] + [(start + n * HOUR, 2, "A", "b", n % 7 + 1) for n in range(0, 320, 3)]
    rows += [(start + n * HOUR, 3, None, None, 1) for n in range(320)] + [(start + n * HOUR, 4, "A", "d", 1) for n in range(255, 275)]
    hourly, model = spark.createDataFrame(rows, HOURLY), mdl.load_model(run.model)
    demand, errors = {(r[1], r[0]): r[4] for r in rows}, {}
    for day in range(3):
        origin = dt.datetime(2019, 10, 1 + day)
        before = [r for r in rows if r[0] < origin]
        for f in forecast_hours(model, spark.createDataFrame(before, HOURLY)).collect():
            actual, week = (demand.get((f.location_id, f.hour_start - d), 0) for d in (0 * HOUR, 168 * HOUR))
            errors.setdefault(f.hour_start.hour + 1, []).append((f.prediction - actual, week - actual))
    got = live.backtest_next_day(model, hourly, first, last).collect()
    assert sorted(r.hours_ahead for r in got) == list(range(1, 25))
    for r in got:
        e = errors[r.hours_ahead]
        rms = lambda i: (sum(x[i] ** 2 for x in e) / len(e)) ** 0.5
        assert r.forecasts == len(e) == 6
        assert (r.mae, r.rmse, r.bias, r.baseline_rmse) == pytest.approx((sum(abs(x[0]) for x in e) / len(e), rms(0), sum(x[0] for x in e) / len(e), rms(1)))
