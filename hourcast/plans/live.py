"""How accurate forecasts would have been if they had been made live, over the held-out period."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast import schemas
from hourcast.config import DEFAULT, DemandConfig
from hourcast.functions.metrics import rmse
from hourcast.operators import features as feat, model as mdl
from hourcast.operators.arrivals import known_features
from hourcast.plans.jobs import StagePaths, current_model_path, input_paths, run_features, run_ingest, run_score, run_train
from hourcast.plans.model import forecast_steps
from hourcast.sources import new_run_dir, read_table, write_table
from hourcast.sources.workspace import checkpointed

LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class AsKnownReport:
    rows: int
    rmse: float | None
    hindsight_rmse: float | None


def run_score_as_known(spark: SparkSession, paths: StagePaths) -> AsKnownReport:
    """Scores the stored predictions' hours again from what had arrived by then, into ``predictions_as_known``."""
    scored = read_table(spark, paths.predictions, schemas.PREDICTIONS).withColumnRenamed("prediction", "hindsight_prediction")
    known = feat.with_calendar(known_features(read_table(spark, paths.clean, schemas.CLEAN_TRIPS), scored))
    rows = mdl.score(mdl.load_model(current_model_path(spark, paths)), known)
    write_table(rows.select(*feat.FEATURE_OUTPUT, "prediction", "hindsight_prediction"), f"{paths.root}/predictions_as_known")
    stored = read_table(spark, f"{paths.root}/predictions_as_known")
    return AsKnownReport(*stored.agg(F.count(F.lit(1)), rmse("demand", "prediction"), rmse("demand", "hindsight_prediction")).first())


def recent_demand(hourly: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each named location's last 24 counts before every midnight from ``first`` to ``last``, where it has as many.

    The midnights between two rows of a location's series belong to the earlier row, so no join is needed.
    """
    series = Window.partitionBy("location_id").orderBy("hour_start")
    start = F.greatest(F.lit(first), F.date_add(F.to_date("hour_start"), 1))
    end = F.least(F.lit(last), F.coalesce(F.to_date("next"), F.lit(last)))
    return (hourly.filter("borough IS NOT NULL AND zone IS NOT NULL")
            .withColumns({"next": F.lead("hour_start").over(series), "recent": F.collect_list(F.col("demand").cast("double")).over(series.rowsBetween(-23, 0))})
            .filter((F.size("recent") == 24) & (start <= end))
            .select("location_id", F.explode(F.sequence(start, end).cast("array<timestamp_ntz>")).alias("hour_start"), "recent"))


def backtest_next_day(model, hourly: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Errors of next-day forecasts by hours ahead, over all midnights from ``first`` to ``last`` as starting points.

    All starting points are forecast together, hour by hour.
    """
    forecasts = forecast_steps(model, checkpointed(recent_demand(hourly, first, last)), 24)
    keys = ["location_id", "hour_start"]
    counts = hourly.select(*keys, F.col("demand").cast("double").alias("actual"))
    week_before = counts.select("location_id", (F.col("hour_start") + F.expr("INTERVAL 7 DAYS")).alias("hour_start"), F.col("actual").alias("baseline"))
    error = F.col("prediction") - F.col("actual")
    return (forecasts.join(counts, keys, "left").join(week_before, keys, "left").na.fill(0.0, ["actual", "baseline"])
            .groupBy((F.hour("hour_start") + 1).alias("hours_ahead"))
            .agg(F.count(F.lit(1)).alias("forecasts"), F.avg(F.abs(error)).alias("mae"), rmse("actual", "prediction").alias("rmse"),
                 F.avg(error).alias("bias"), rmse("actual", "baseline").alias("baseline_rmse")))


def _trained(spark: SparkSession, data_dir: str, name: str) -> StagePaths:
    paths = StagePaths(new_run_dir(spark, name))
    run_ingest(spark, *input_paths(data_dir), paths)
    run_features(spark, paths)
    run_train(spark, paths)
    return paths


def job_score_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """The held-out hours scored from the records that had arrived when each began, beside the scores in hindsight."""
    paths = _trained(spark, data_dir, "job_score_as_known")
    run_score(spark, paths)
    report = run_score_as_known(spark, paths)
    LOG.info("%s rows scored as known; rmse %s, in hindsight %s", report.rows, report.rmse, report.hindsight_rmse)
    return read_table(spark, f"{paths.root}/predictions_as_known")


def job_backtest_next_day(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT) -> DataFrame:
    """Errors of next-day forecasts made at every midnight from the cutoff to the end of the year."""
    paths = _trained(spark, data_dir, "job_backtest_next_day")
    hourly = read_table(spark, paths.hourly, schemas.HOURLY_DEMAND)
    first = dt.datetime.fromisoformat(cfg.cutoff).date()
    return backtest_next_day(mdl.load_model(current_model_path(spark, paths)), hourly, first, dt.date(cfg.year, 12, 31))
