"""Model analyses: assembly, fitting, scoring, persistence, backtests."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from hourcast.config import DEFAULT, DemandConfig
from hourcast.functions.calendar import ntz
from hourcast.functions.metrics import r2, rmse
from hourcast.operators import evaluation, features as feat, model as mdl
from hourcast.plans.common import FEATURES_CTE, features, with_ctes
from hourcast.plans.jobs import StagePaths, run_features, run_ingest, run_train, input_paths
from hourcast import schemas
from hourcast.sources import new_run_dir, read_feature_store, read_table, write_table
from hourcast.sources.workspace import checkpointed


def _fitted(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT):
    """Feature rows, their split and a model fitted on the train side.

    The feature rows are checkpointed first: counting, fitting and scoring
    then read the small zone-hour table instead of rescanning the trips.
    """
    rows = checkpointed(features(spark, data_dir, cfg))
    train, test = feat.split_by_time(rows, cfg.cutoff)
    return rows, train, test, mdl.fit_model(train, cfg)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five model inputs of each feature row packed in order, shown as an array."""
    return mdl.features_as_array(features(spark, data_dir), DEFAULT.feature_columns)


def gbt_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the configured trees on train rows and predicts every test row."""
    _, _, test, model = _fitted(spark, data_dir)
    return mdl.score(model, test).select("location_id", "hour_start", "demand", "prediction")


def fit_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembly and trees fitted as one model; its accuracy on its own train rows."""
    _, train, _, model = _fitted(spark, data_dir)
    return (mdl.score(model, train)
            .agg(F.count(F.lit(1)).alias("train_rows"),
                 rmse("demand", "prediction").alias("train_rmse"),
                 r2("demand", "prediction").alias("train_r2")))


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row, train and test alike, with the fitted model's prediction."""
    rows, _, _, model = _fitted(spark, data_dir)
    return mdl.score(model, rows)


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions before saving beside those of the saved-then-loaded model.

    The model is saved twice to one path; the second save replaces the first.
    """
    _, _, test, model = _fitted(spark, data_dir)
    path = new_run_dir(spark, "save_model") + "/model"
    mdl.save_model(model, path, overwrite=True)
    mdl.save_model(model, path, overwrite=True)
    loaded = mdl.load_model(path)
    keys = ["location_id", "hour_start"]
    before = mdl.score(model, test).select(*keys, "prediction")
    after = mdl.score(loaded, test).select(*keys, F.col("prediction").alias("prediction_loaded"))
    return before.join(after, keys)


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by the model that the training job saved, after loading it."""
    paths = StagePaths(new_run_dir(spark, "load_model"))
    run_ingest(spark, *input_paths(data_dir), paths)
    run_features(spark, paths)
    run_train(spark, paths)
    test = feat.since(read_feature_store(spark, paths.features), DEFAULT.cutoff)
    return (mdl.score(mdl.load_model(paths.model), test)
            .select("location_id", "hour_start", "demand", "prediction"))


IMPORTANCE_SCHEMA = StructType([StructField("position", IntegerType(), False),
                                StructField("feature", StringType(), False),
                                StructField("importance", DoubleType(), False)])


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model input's share of the fitted trees' split gain (shares sum to 1)."""
    _, _, _, model = _fitted(spark, data_dir)
    shares = model.stages[-1].featureImportances.toArray()
    rows = [(i + 1, c, float(v)) for i, (c, v) in enumerate(zip(DEFAULT.feature_columns, shares))]
    return spark.createDataFrame(rows, IMPORTANCE_SCHEMA)


def residual_bands_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, the 10th, 50th and 90th percentile of the model's test residuals."""
    _, _, test, model = _fitted(spark, data_dir)
    return evaluation.residual_bands(mdl.score(model, test))


STUMP_SCHEMA = StructType([StructField("feature", StringType(), True),
                           StructField("threshold", DoubleType(), True),
                           StructField("left_mean", DoubleType(), True),
                           StructField("right_mean", DoubleType(), True),
                           StructField("train_sse", DoubleType(), True)])


def model_first_split_stump(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tree of depth one: its split, the side means and the train SSE.

    The leaf floor is lifted so the split is the unconstrained least-squares one.
    """
    cfg = DEFAULT.with_(max_iter=1, max_depth=1, min_leaf_share=0.0)
    _, train, _, model = _fitted(spark, data_dir, cfg)
    split = mdl.root_split(model, cfg.feature_columns)
    return mdl.split_summary(train, split)


BACKTEST_SCHEMA = StructType([StructField("cutoff", DateType(), True),
                              StructField("train_rows", LongType(), True),
                              StructField("test_rows", LongType(), True),
                              StructField("rmse", DoubleType(), True),
                              StructField("r2", DoubleType(), True),
                              StructField("baseline_rmse", DoubleType(), True)])


def monthly_cutoffs(year: int, first_month: int, last_month: int) -> list[str]:
    return [f"{year:04d}-{m:02d}-01" for m in range(first_month, last_month + 1)]


def _next_month(day: str) -> str:
    y, m = int(day[:4]), int(day[5:7])
    y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return f"{y:04d}-{m:02d}-01"


def backtest(rows: DataFrame, cutoffs: list[str], cfg: DemandConfig = DEFAULT,
             parallelism: int = 3) -> DataFrame:
    """Refits at each cutoff on earlier rows and measures the cutoff's month.

    The fits are independent Spark jobs, submitted from a few threads so the
    cluster can run them side by side. ``rows`` should be stored or
    checkpointed, since every fit reads it.
    """
    def one(cutoff: str):
        train = rows.filter(F.col("hour_start") < ntz(cutoff + " 00:00:00"))
        month = rows.filter((F.col("hour_start") >= ntz(cutoff + " 00:00:00"))
                            & (F.col("hour_start") < ntz(_next_month(cutoff) + " 00:00:00")))
        model = mdl.fit_model(train, cfg)
        m = (mdl.score(model, month)
             .agg(F.count(F.lit(1)).alias("n"), rmse("demand", "prediction").alias("rmse"),
                  r2("demand", "prediction").alias("r2"), rmse("demand", "lag_1h").alias("base"))
             .first())
        return (dt.date.fromisoformat(cutoff), train.count(), int(m["n"]), m["rmse"], m["r2"], m["base"])

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        out = list(pool.map(one, cutoffs))
    return rows.sparkSession.createDataFrame(out, BACKTEST_SCHEMA)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly refits from July to December, each measured on its month beside lag_1h."""
    rows = checkpointed(features(spark, data_dir))
    return backtest(rows, monthly_cutoffs(DEFAULT.year, 7, 12))


NEXT_HOUR_COLUMNS = ("location_id", "hour_start", "hour_of_day", "day_of_week", "lag_1h",
                     "lag_24h", "rolling_avg_3h")


def next_hour_rows(hourly_rows: DataFrame, min_rows: int = 24) -> DataFrame:
    """One unlabelled row per named location at the hour after its last observed one.

    Its features follow the same row rules as stored rows: ``lag_1h`` is the
    last row's demand, ``lag_24h`` the demand 24 rows before the new row,
    ``rolling_avg_3h`` the mean of the last three rows.
    """
    last = (hourly_rows.filter(F.col("borough").isNotNull() & F.col("zone").isNotNull())
            .groupBy("location_id", "borough", "zone")
            .agg(F.max("hour_start").alias("last_hour"), F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= min_rows))
    new = last.select((F.col("last_hour") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
                      "location_id", "borough", "zone", F.lit(None).cast("long").alias("demand"))
    # Observed rows always have a demand, so a NULL demand marks the new rows.
    return (feat.demand_features(hourly_rows.unionByName(new))
            .filter(F.col("demand").isNull())
            .select(*NEXT_HOUR_COLUMNS))


def score_next_hour(model, hourly_rows: DataFrame, min_rows: int = 24) -> DataFrame:
    """The model's forecast for each named location's next hour (see :func:`next_hour_rows`)."""
    return mdl.score(model, next_hour_rows(hourly_rows, min_rows))


def job_score_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each named location's forecast for the hour after its last observed hour.

    Uses the model and the hourly series stored by the training run.
    """
    paths = StagePaths(new_run_dir(spark, "job_score_next_hour"))
    run_ingest(spark, *input_paths(data_dir), paths)
    run_features(spark, paths)
    run_train(spark, paths)
    stored_hourly = read_table(spark, paths.hourly, schemas.HOURLY_DEMAND)
    return score_next_hour(mdl.load_model(paths.model), stored_hourly)


def forecast_steps(model, series: DataFrame, hours: int) -> DataFrame:
    """Forecasts for ``hours`` hours in a row, from each row's ``hour_start`` on.

    ``recent`` holds the row's last 24 values, oldest first. Each forecast
    becomes the newest of them, which the next hour's lags and mean look back
    at. Other columns are kept.
    """
    places = [c for c in series.columns if c not in ("hour_start", "recent")]
    steps, back = [], lambda n: F.element_at("recent", -n)
    for _ in range(hours):
        rows = feat.with_calendar(series).withColumns({
            "lag_1h": back(1), "lag_24h": back(24).cast("long"), "rolling_avg_3h": (back(1) + back(2) + back(3)) / 3})
        scored = checkpointed(mdl.score(model, rows))
        steps.append(scored.select(*places, *NEXT_HOUR_COLUMNS[1:], "prediction"))
        series = scored.select(*places, (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
                               F.concat(F.slice("recent", 2, 23), F.array("prediction")).alias("recent"))
    return reduce(DataFrame.unionByName, steps)


def forecast_hours(model, hourly_rows: DataFrame, hours: int = 24) -> DataFrame:
    """Forecasts for the ``hours`` after the latest one of any location, for each named location with 24 rows or more.

    Only the last 24 values of each location are carried along, so a step's work follows the number of locations.
    """
    latest = hourly_rows.agg(F.max("hour_start")).first()[0]
    if latest is None:
        raise mdl.EmptySplitError("hourly series has no rows")
    newest = Window.partitionBy("location_id").orderBy(F.desc("hour_start"))
    series = (hourly_rows.filter("borough IS NOT NULL AND zone IS NOT NULL").withColumn("rn", F.row_number().over(newest)).filter("rn <= 24")
              .groupBy("location_id", "borough", "zone").agg(F.transform(F.array_sort(F.collect_list(F.struct("hour_start", "demand"))), lambda x: x["demand"].cast("double")).alias("recent"))
              .filter(F.size("recent") == 24))
    return forecast_steps(model, series.withColumn("hour_start", ntz(latest + dt.timedelta(hours=1))), hours)


def demand_forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next 24 hours' demand in every named location, from the stored model and series; stored as a table."""
    paths = StagePaths(new_run_dir(spark, "demand_forecast_next_day"))
    run_ingest(spark, *input_paths(data_dir), paths)
    run_features(spark, paths)
    run_train(spark, paths)
    forecasts = forecast_hours(mdl.load_model(paths.model), read_table(spark, paths.hourly, schemas.HOURLY_DEMAND))
    write_table(forecasts, f"{paths.root}/next_day")
    return read_table(spark, f"{paths.root}/next_day")


ASSEMBLE_FEATURES_SQL = with_ctes(FEATURES_CTE, """
SELECT location_id, hour_start,
       [CAST(hour_of_day AS DOUBLE), CAST(day_of_week AS DOUBLE), CAST(lag_1h AS DOUBLE),
        CAST(lag_24h AS DOUBLE), rolling_avg_3h] AS features
FROM features""")

MODEL_FIRST_SPLIT_STUMP_SQL = with_ctes(FEATURES_CTE + """,
train AS (SELECT * FROM features WHERE hour_start < TIMESTAMP '2019-10-01 00:00:00'),
long AS (
    SELECT 'hour_of_day' AS feature, CAST(hour_of_day AS DOUBLE) AS x, CAST(demand AS DOUBLE) AS y FROM train
    UNION ALL SELECT 'day_of_week', CAST(day_of_week AS DOUBLE), demand FROM train
    UNION ALL SELECT 'lag_1h', CAST(lag_1h AS DOUBLE), demand FROM train
    UNION ALL SELECT 'lag_24h', CAST(lag_24h AS DOUBLE), demand FROM train
    UNION ALL SELECT 'rolling_avg_3h', rolling_avg_3h, demand FROM train
),
per_value AS (
    SELECT feature, x, count(*) AS n, sum(y) AS s, sum(y * y) AS q FROM long GROUP BY feature, x
),
cum AS (
    SELECT feature, x, lead(x) OVER (PARTITION BY feature ORDER BY x) AS next_x,
           sum(n) OVER w AS ln, sum(s) OVER w AS ls, sum(q) OVER w AS lq,
           sum(n) OVER t AS tn, sum(s) OVER t AS ts, sum(q) OVER t AS tq
    FROM per_value
    WINDOW w AS (PARTITION BY feature ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           t AS (PARTITION BY feature)
),
splits AS (
    SELECT feature, (x + next_x) / 2 AS threshold, ls / ln AS left_mean, (ts - ls) / (tn - ln) AS right_mean,
           (lq - ls * ls / ln) + ((tq - lq) - (ts - ls) * (ts - ls) / (tn - ln)) AS train_sse
    FROM cum WHERE next_x IS NOT NULL
)""", """
SELECT feature, threshold, left_mean, right_mean, train_sse FROM splits
ORDER BY train_sse, feature, threshold LIMIT 1""")
