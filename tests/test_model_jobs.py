"""The stored model's jobs: scoring, reports, tuning, promotion and a redelivered month."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourcast import schemas
from hourcast.config import DemandConfig
from hourcast.functions.calendar import ntz
from hourcast.operators import model as mdl
from hourcast.plans import jobs, model, trips, tuning
from hourcast.plans.common import features
from hourcast.sources import read_feature_store, read_table, write_table

FEW = DemandConfig(max_iter=3)


def _rmse(df, column):
    return df.agg(F.sqrt(F.avg(F.pow(F.col("demand") - F.col(column), 2)))).first()[0]


@pytest.fixture(scope="module")
def run(spark, sf0001, tmp_path_factory):
    """A run stored by month."""
    paths = jobs.StagePaths(str(tmp_path_factory.mktemp("run")))
    jobs.run_ingest(spark, *jobs.input_paths(sf0001), paths, by_month=True)
    jobs.run_features(spark, paths, by_month=True)
    return paths


def test_score_job_gives_every_row_from_the_cutoff_on(spark, sf001):
    scored = jobs.job_score(spark, sf001).checkpoint()
    rows = features(spark, sf001).filter(F.col("hour_start") >= ntz("2019-10-01 00:00:00")).checkpoint()
    assert scored.columns == ["hour_start", "location_id", "borough", "zone", "demand", "prediction"]
    copied = scored.columns[:-1]
    assert scored.select(copied).exceptAll(rows.select(copied)).isEmpty() and scored.count() == rows.count()
    assert _rmse(scored, "prediction") <= _rmse(rows, "lag_1h")


def test_reports_rank_boroughs_and_show_the_zones_first_hours(spark, scratch):
    # Made-up predictions: a tie between boroughs, one without a name, and more hours of the report zone than fit.
    start = dt.datetime(2019, 10, 1)
    rows = [(start + dt.timedelta(hours=h), 7, "North", "Market Square North", 2, 2.5) for h in range(200)]
    rows += [(start, 8, "East", "Alpha", 2, 0.0), (start, 9, "West", "Beta", 1, 0.0), (start, 10, "West", "market square north", 8, 0.0), (start, 11, None, None, 99, 0.0)]
    paths = jobs.StagePaths(scratch)
    write_table(spark.createDataFrame(rows[::-1], schemas.PREDICTIONS), paths.predictions)
    jobs.run_reports(spark, paths)
    assert [tuple(r) for r in read_table(spark, paths.borough_ranking).orderBy("place").collect()] == [(1, "West", 4.5), (2, "East", 2.0), (3, "North", 2.0)]
    series = read_table(spark, paths.zone_series).orderBy("hour_start").collect()
    assert [(r.hour_start, r.demand, r.prediction) for r in series] == [(r[0], 2, 2.5) for r in rows[:168]]


def test_loaded_model_predicts_as_before_saving(spark, sf0001):
    loaded = {(r.location_id, r.hour_start): r.prediction for r in model.load_model(spark, sf0001).collect()}
    fitted = {(r.location_id, r.hour_start): r.prediction for r in model.gbt_regressor(spark, sf0001).collect()}
    assert loaded == fitted and loaded


def test_batch_scoring_keeps_every_feature_row(spark, sf0001):
    scored, rows = model.score_batch(spark, sf0001).checkpoint(), features(spark, sf0001).checkpoint()
    assert scored.columns == [*rows.columns, "prediction"] and scored.filter("prediction IS NULL").isEmpty()
    assert scored.count() == rows.count() and scored.drop("prediction").exceptAll(rows).isEmpty()


def test_schema_report_lists_columns_in_order(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/taxi_trips.parquet")
    got = [tuple(r) for r in trips.describe_schema(spark, sf0001).orderBy("ordinal").collect()]
    assert got == [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(raw.schema.fields, 1)] and len(got) == 20


def test_tuning_chooses_the_least_validation_error(spark, run):
    rows = tuning.tune(spark, run, settings=((1, 1), (3, 200), (3, 10)), cfg=FEW)
    chosen = [r for r in rows if r[4]]
    assert len(chosen) == 1 and chosen[0][3] == min(r[3] for r in rows)
    assert [r[5] is None for r in rows] == [not r[4] for r in rows]
    test = read_feature_store(spark, run.features).filter(F.col("hour_start") >= ntz(FEW.cutoff))
    assert _rmse(mdl.score(mdl.load_model(run.model), test), "prediction") == pytest.approx(chosen[0][5])
    with pytest.raises(mdl.EmptySplitError, match="validation"):
        tuning.tune(spark, run, validation_start=FEW.cutoff, cfg=FEW)


def test_the_better_model_is_in_use_afterwards(spark, run):
    train, _ = jobs._split(spark, run, FEW)
    test = read_feature_store(spark, run.features).filter(F.col("hour_start") >= ntz(tuning.RETRAIN_UNTIL))
    in_use = lambda: _rmse(mdl.score(mdl.load_model(jobs.current_model_path(spark, run)), test), "prediction")
    mdl.save_model(mdl.fit_model(train.withColumn("demand", F.col("demand") + 50), FEW), run.model)  # a bad model
    first = tuning.retrain(spark, run, cfg=FEW)
    assert [r[5] for r in first] == [False, True] and in_use() == pytest.approx(first[1][3])
    again = tuning.retrain(spark, run, cfg=FEW)  # the same candidate is no better than itself
    assert [r[5] for r in again] == [True, False] and in_use() == pytest.approx(again[0][3]) == pytest.approx(first[1][3])
    with pytest.raises(mdl.EmptySplitError):
        tuning.retrain(spark, run, until="2021-01-01 00:00:00", cfg=FEW)
    assert in_use() == pytest.approx(first[1][3])
    jobs.run_train(spark, run, FEW)
    assert jobs.current_model_path(spark, run) == run.model


def test_a_redelivered_month_equals_a_rebuild(spark, run, scratch):
    clean = read_table(spark, run.clean, schemas.CLEAN_TRIPS).checkpoint()
    may = (F.month("pickup_ts") == 5)
    busiest = clean.groupBy("location_id").count().orderBy(F.desc("count")).first().location_id
    corrected = clean.filter(may & ((F.col("location_id") != busiest) | (F.dayofmonth("pickup_ts") > 9)))
    rebuilt = jobs.StagePaths(scratch)
    write_table(clean.filter(~may).unionByName(corrected), rebuilt.clean)
    jobs.run_features(spark, rebuilt)
    assert jobs.run_redelivered_month(spark, run, corrected, 2019, 5).changed_locations == 1
    want = jobs.feature_fingerprint(read_feature_store(spark, rebuilt.features))
    assert jobs.feature_fingerprint(read_feature_store(spark, run.features)) == want
    assert jobs.run_redelivered_month(spark, run, corrected, 2019, 5).changed_locations == 0
    assert jobs.feature_fingerprint(read_feature_store(spark, run.features)) == want
    jobs.run_redelivered_month(spark, run, clean.limit(0), 2019, 5)  # a month without any trips left
    left = read_table(spark, run.clean, schemas.CLEAN_TRIPS)
    assert left.filter(may).isEmpty() and left.count() == clean.filter(~may).count()
    write_table(left, rebuilt.clean)
    jobs.run_features(spark, rebuilt)
    assert jobs.feature_fingerprint(read_feature_store(spark, run.features)) == jobs.feature_fingerprint(read_feature_store(spark, rebuilt.features))
