"""Stored stages after faults: a half-appended month, a missing store, a session without a checkpoint folder."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from hourcast import schemas
from hourcast.functions.calendar import ntz
from hourcast.operators.model import EmptySplitError
from hourcast.plans import jobs
from hourcast.sources import read_feature_store, read_table


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


@pytest.fixture(scope="module")
def year(spark, tmp_path_factory, request):
    """A run over the whole year and its clean trips."""
    data = request.getfixturevalue("sf0001")
    paths = jobs.StagePaths(str(tmp_path_factory.mktemp("year")))
    jobs.run_ingest(spark, *jobs.input_paths(data), paths)
    jobs.run_features(spark, paths)
    return paths, read_table(spark, paths.clean, schemas.CLEAN_TRIPS)


def _until_december(spark, clean, scratch):
    paths = jobs.StagePaths(scratch)
    clean.filter(F.col("pickup_ts") < ntz("2019-12-01 00:00:00")).write.parquet(paths.clean)
    jobs.run_features(spark, paths)
    return paths


def test_an_append_completes_a_half_committed_month_once(spark, year, scratch):
    full, clean = year
    paths = _until_december(spark, clean, scratch)
    before = _files(paths.features)
    december = read_feature_store(spark, full.features).filter(F.col("hour_start") >= ntz("2019-12-01 00:00:00"))
    busiest = december.groupBy("location_id").count().orderBy(F.desc("count")).first().location_id
    december.filter(F.col("location_id") == busiest).write.mode("append").partitionBy("location_id").parquet(paths.features)
    jobs.run_append_month(spark, paths, clean, 2019, 12)
    done = _files(paths.features)
    jobs.run_append_month(spark, paths, clean, 2019, 12)
    assert jobs.feature_fingerprint(read_feature_store(spark, paths.features)) == jobs.feature_fingerprint(read_feature_store(spark, full.features))
    assert before.items() <= done.items() and done == _files(paths.features)


def test_an_append_refuses_a_month_stored_with_other_counts(spark, year, scratch):
    _, clean = year
    paths = _until_december(spark, clean, scratch)
    november = clean.filter(F.col("pickup_ts") >= ntz("2019-11-15 00:00:00"))
    with pytest.raises(jobs.StoredMonthDiffersError):
        jobs.run_append_month(spark, paths, november, 2019, 11)


def test_scoring_nothing_keeps_earlier_predictions(spark, year, scratch):
    from hourcast.config import DemandConfig
    full, _ = year
    jobs.run_train(spark, full, DemandConfig(max_iter=2))
    report = jobs.run_score(spark, full)
    rows = read_table(spark, full.predictions).count()
    assert rows == report.prediction_rows > 0
    jobs.run_reports(spark, full)
    assert read_table(spark, full.borough_ranking).count() > 0
    gone = jobs.StagePaths(scratch)
    read_table(spark, full.predictions).write.parquet(gone.predictions)
    from hourcast.operators import model
    model.save_model(model.load_model(full.model), gone.model)
    with pytest.raises(EmptySplitError):
        jobs.run_score(spark, gone)
    assert read_table(spark, gone.predictions).count() == rows


def test_model_queries_need_no_checkpoint_folder(sf0001):
    code = ("from pyspark.sql import SparkSession; from hourcast.plans import model; "
            "s = SparkSession.builder.master('local[4]').config('spark.ui.enabled', 'false').config('spark.sql.shuffle.partitions', '4').getOrCreate(); "
            f"assert model.model_first_split_stump(s, {sf0001!r}).count() == 1")
    top = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", code], cwd=top, env=os.environ | {"PYTHONPATH": top}, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]


def test_next_day_forecasts_feed_on_each_other(spark, year):
    from hourcast.operators import model as mdl
    from hourcast.plans.model import forecast_hours, next_hour_rows
    full, _ = year
    hourly = read_table(spark, full.hourly, schemas.HOURLY_DEMAND)
    model = mdl.fit_model(read_feature_store(spark, full.features), jobs.DEFAULT.with_(max_iter=2, min_leaf_share=0.0))
    by_place = {}
    for r in forecast_hours(model, hourly).orderBy("hour_start").collect():
        by_place.setdefault(r.location_id, []).append(r)
    lags = lambda r: (r.lag_1h, r.lag_24h, round(r.rolling_avg_3h, 9))
    assert {k: lags(v[0]) for k, v in by_place.items()} == {r.location_id: lags(r) for r in next_hour_rows(hourly).collect()}
    for rows in by_place.values():
        assert len(rows) == 24
        assert all(b.lag_1h == a.prediction for a, b in zip(rows, rows[1:]))
        assert rows[4].rolling_avg_3h == pytest.approx(sum(r.prediction for r in rows[1:4]) / 3)


def test_ingest_reads_monthly_files_under_the_feeds_own_names(spark, scratch):
    from hourcast.sources.tables import MissingColumnsError
    january = spark.sql("SELECT 1L trip_id, TIMESTAMP_NTZ '2019-01-05 10:00:00' tpep_pickup_datetime, 1D passenger_count, 2D trip_distance, 7D fare_amount, 1 PULocationID")
    february = spark.sql("SELECT '2' trip_id, TIMESTAMP_NTZ '2019-02-05 10:00:00' tpep_pickup_datetime, 1L passenger_count, 2D trip_distance, 7D fare_amount, 2D PULocationID, 2.5D congestion_surcharge")
    january.write.parquet(f"{scratch}/feed/trips_2019-01.parquet")
    february.write.parquet(f"{scratch}/feed/trips_2019-02.parquet")
    spark.sql("SELECT 1 LocationID, 'B' Borough, ' Z' Zone, 'Core' service_zone").write.option("header", True).option("ignoreLeadingWhiteSpace", False).csv(f"{scratch}/zones.csv")
    paths = jobs.StagePaths(f"{scratch}/run")
    jobs.run_ingest(spark, f"{scratch}/feed/trips_*", f"{scratch}/zones.csv", paths)
    got = {(r.trip_id, r.location_id, r.borough, r.zone, r.congestion_surcharge) for r in read_table(spark, paths.clean).collect()}
    assert got == {(1, 1, "B", " Z", None), (2, 2, None, None, 2.5)}
    january.drop("fare_amount").write.parquet(f"{scratch}/feed/trips_2019-03.parquet")
    with pytest.raises(MissingColumnsError):
        jobs.run_ingest(spark, f"{scratch}/feed/trips_*", f"{scratch}/zones.csv", paths)


def test_a_month_is_gathered_before_it_is_written(spark, scratch):
    import glob

    from hourcast.sources.months import write_months

    trips = spark.range(0, 400, 1, 4).selectExpr("id", "timestamp_ntz'2019-01-15 00:00:00' + make_interval(0, cast(id % 3 as int)) AS pickup_ts")
    write_months(trips, f"{scratch}/months", "pickup_ts")
    assert {m: len(glob.glob(f"{scratch}/months/month={m}/*.parquet")) for m in (201901, 201902, 201903)} == {201901: 1, 201902: 1, 201903: 1}
    assert spark.read.parquet(f"{scratch}/months").count() == 400
