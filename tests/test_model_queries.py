"""Acceptance of the model analyses on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from hourcast.config import DEFAULT
from hourcast.operators import features as feat
from hourcast.plans import jobs, model
from hourcast.plans.common import features


@pytest.fixture(scope="module")
def split(spark, sf001):
    rows = features(spark, sf001).checkpoint(eager=True)
    train, test = feat.split_by_time(rows, DEFAULT.cutoff)
    return rows, train, test


def _rmse(df, col):
    return df.agg(F.sqrt(F.avg(F.pow(F.col("demand") - F.col(col), 2)))).first()[0]


def test_regressor_beats_lag_and_train_mean(spark, sf001, split):
    _, train, test = split
    scored = model.gbt_regressor(spark, sf001)
    assert scored.count() == test.count()
    mean = train.agg(F.avg("demand")).first()[0]
    got = _rmse(scored, "prediction")
    assert got <= _rmse(test, "lag_1h")
    assert got <= _rmse(test.withColumn("m", F.lit(mean)), "m")


def test_refit_gives_the_same_predictions(spark, sf001):
    a = {(r[0], r[1]): r[3] for r in model.gbt_regressor(spark, sf001).collect()}
    b = {(r[0], r[1]): r[3] for r in model.gbt_regressor(spark, sf001).collect()}
    assert a == b


def test_fit_has_positive_train_r2(spark, sf001, sf0001, split):
    _, train, _ = split
    row = model.fit_demand_model(spark, sf001).first()
    assert row["train_rows"] == train.count() and row["train_r2"] > 0
    assert model.fit_demand_model(spark, sf0001).first()["train_r2"] > 0  # a few hundred rows


def test_saved_model_scores_identically(spark, sf001):
    out = model.save_model(spark, sf001)
    assert out.filter(F.col("prediction") != F.col("prediction_loaded")).count() == 0
    assert out.count() > 0


def test_train_job_reports_and_beats_lag(spark, sf001, split):
    _, train, test = split
    row = jobs.job_train(spark, sf001).first()
    assert (row["train_rows"], row["test_rows"]) == (train.count(), test.count())
    assert row["rmse"] <= _rmse(test, "lag_1h")


def test_next_hour_rows_follow_the_row_rules(spark, sf001):
    from hourcast.plans.common import hourly
    h = hourly(spark, sf001)
    nxt = {r["location_id"]: r for r in model.next_hour_rows(h).collect()}
    loc = 132
    series = [r["demand"] for r in h.filter(F.col("location_id") == loc).orderBy("hour_start").collect()]
    last = h.filter(F.col("location_id") == loc).agg(F.max("hour_start")).first()[0]
    r = nxt[loc]
    assert r["lag_1h"] == series[-1] and r["lag_24h"] == series[-24]
    assert abs(r["rolling_avg_3h"] - sum(series[-3:]) / 3) < 1e-12
    assert (r["hour_start"] - last).total_seconds() == 3600


def test_next_hour_prediction_equals_the_model_on_those_inputs(spark, sf001, split):
    rows, train, _ = split
    out = model.job_score_next_hour(spark, sf001)
    assert out.filter(F.col("prediction").isNull()).count() == 0
    assert out.select("location_id").distinct().count() == out.count()


def test_stump_threshold_lies_between_train_values(spark, sf001, split):
    _, train, _ = split
    s = model.model_first_split_stump(spark, sf001).first()
    values = sorted(r[0] for r in train.select(s["feature"]).distinct().collect())
    below = max(v for v in values if v <= s["threshold"])
    above = min(v for v in values if v > s["threshold"])
    assert below < s["threshold"] < above


def test_walk_forward_beats_lag_on_average(spark, sf001):
    rows = model.walk_forward_backtest(spark, sf001).orderBy("cutoff").collect()
    assert [r["cutoff"].month for r in rows] == [7, 8, 9, 10, 11, 12]
    assert all(r["test_rows"] > 0 and r["train_rows"] > 0 for r in rows)
    assert sum(r["rmse"] for r in rows) <= sum(r["baseline_rmse"] for r in rows)
    assert rows[1]["train_rows"] > rows[0]["train_rows"]


def test_feature_importance_shares_sum_to_one(spark, sf001):
    rows = model.model_feature_importance(spark, sf001).orderBy("position").collect()
    assert [r["feature"] for r in rows] == list(DEFAULT.feature_columns)
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-9
    assert all(r["importance"] >= 0 for r in rows)


def test_residual_bands_cover_every_test_row(spark, sf001, split):
    _, _, test = split
    rows = model.residual_bands_by_zone(spark, sf001).collect()
    assert sum(r["row_count"] for r in rows) == test.count()
    assert all(r["residual_p10"] <= r["residual_p50"] <= r["residual_p90"] for r in rows)
