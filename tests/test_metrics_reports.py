import math

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from hourcast.operators import evaluation, reports

ROWS = [("North", 1, 2.0), ("North", 2, 2.0), ("South", 3, 2.0), ("South", 6, 4.0)]
SCHEMA = "borough string, demand bigint, prediction double"


def test_rmse_and_r2_by_hand(spark):
    m = evaluation.regression_metrics(spark.createDataFrame(ROWS, SCHEMA)).first()
    assert m["row_count"] == 4
    assert abs(m["rmse"] - math.sqrt(1.5)) < 1e-12
    assert abs(m["r2"] - 4 / 7) < 1e-12


def test_metrics_match_spark_evaluator(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).withColumn("demand", F.col("demand").cast("double"))
    m = evaluation.regression_metrics(df).first()
    for name in ("rmse", "r2"):
        ev = RegressionEvaluator(labelCol="demand", predictionCol="prediction", metricName=name)
        assert abs(ev.evaluate(df) - m[name]) < 1e-12


def test_constant_label_gives_null_r2_and_empty_input_gives_nulls(spark):
    const = spark.createDataFrame([("A", 3, 1.0), ("A", 3, 2.0)], SCHEMA)
    m = evaluation.regression_metrics(const).first()
    assert m["r2"] is None and m["rmse"] is not None
    empty = evaluation.regression_metrics(spark.createDataFrame([], SCHEMA)).first()
    assert empty["row_count"] == 0 and empty["rmse"] is None and empty["r2"] is None


def test_r2_can_be_negative(spark):
    df = spark.createDataFrame([("A", 1, 5.0), ("A", 2, 5.0)], SCHEMA)
    assert evaluation.regression_metrics(df).first()["r2"] < 0


def test_borough_report_and_ranking(spark):
    df = spark.createDataFrame(ROWS + [(None, 50, 1.0)], SCHEMA)
    ranked = reports.rank_boroughs(reports.borough_mean_demand(df)).collect()
    assert [(r["place"], r["borough"], r["mean_demand"]) for r in ranked] == [(1, "South", 4.5), (2, "North", 1.5)]


def test_ranking_ties_use_binary_name_order(spark):
    df = spark.createDataFrame([("b", 1, 0.0), ("B", 1, 0.0), ("a", 1, 0.0)], SCHEMA)
    ranked = reports.rank_boroughs(reports.borough_mean_demand(df)).collect()
    assert [r["borough"] for r in ranked] == ["B", "a", "b"]


def test_grouped_metrics_and_baselines(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    by = {r["borough"]: r for r in evaluation.metrics_by(df, ["borough"]).collect()}
    assert by["North"]["row_count"] == 2 and abs(by["North"]["rmse"] - math.sqrt(0.5)) < 1e-12
    test = df.withColumns({"lag_1h": F.col("prediction").cast("long"), "lag_24h": F.lit(1).cast("long"),
                           "rolling_avg_3h": F.col("prediction")})
    base = {r["baseline"]: r for r in evaluation.baseline_metrics(test).collect()}
    assert abs(base["rolling_avg_3h"]["rmse"] - math.sqrt(1.5)) < 1e-12
    assert base["lag_24h"]["row_count"] == 4


def test_zone_filter_is_exact_and_series_is_limited(spark):
    import datetime as dt
    rows = [(dt.datetime(2019, 10, 1) + dt.timedelta(hours=i), 1 + i % 2, "X", z, 1, 1.0)
            for i, z in enumerate(["Market Square North", " Market Square North", "market square north"] * 100)]
    df = spark.createDataFrame(rows, "hour_start timestamp_ntz, location_id int, borough string, zone string, demand bigint, prediction double")
    assert reports.for_zone(df, "Market Square North").count() == 100
    series = reports.zone_series(df, "Market Square North", 7).collect()
    assert len(series) == 7 and series[0]["hour_start"] == dt.datetime(2019, 10, 1)


def test_largest_errors_ranked(spark):
    import datetime as dt
    rows = [(dt.datetime(2019, 10, 1, h), 1, "X", "Z", d, 1.0) for h, d in [(0, 5), (1, 1), (2, 9), (3, 5)]]
    df = spark.createDataFrame(rows, "hour_start timestamp_ntz, location_id int, borough string, zone string, demand bigint, prediction double")
    out = reports.largest_errors(df, 3).collect()
    assert [(r["place"], r["demand"], r["abs_error"]) for r in out] == [(1, 9, 8.0), (2, 5, 4.0), (3, 5, 4.0)]
    assert out[1]["hour_start"] < out[2]["hour_start"]


def test_residual_bands_per_location(spark):
    import datetime as dt
    # made-up scored rows: location 1 residuals 0..99, location 2 residuals all 5
    rows = [(dt.datetime(2019, 10, 1) + dt.timedelta(hours=i), 1, "X", "A", i, 0.0) for i in range(100)]
    rows += [(dt.datetime(2019, 10, 1) + dt.timedelta(hours=i), 2, "Y", "B", 6, 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "hour_start timestamp_ntz, location_id int, borough string, zone string, demand bigint, prediction double")
    out = {r["location_id"]: r for r in evaluation.residual_bands(df).collect()}
    a, b = out[1], out[2]
    assert a["row_count"] == 100 and abs(a["mean_residual"] - 49.5) < 1e-12
    assert abs(a["residual_p10"] - 9) <= 1 and abs(a["residual_p50"] - 49) <= 1 and abs(a["residual_p90"] - 89) <= 1
    assert (b["residual_p10"], b["residual_p50"], b["residual_p90"]) == (5.0, 5.0, 5.0)
