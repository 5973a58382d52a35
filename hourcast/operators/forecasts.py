"""Stored forecasts from earlier models, compared with what actually happened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.metrics import squared_error


def normalize_versions(forecasts: DataFrame) -> DataFrame:
    """One row per ``forecast_id`` with ``model_version`` trimmed and lower-cased.

    Repeated forecast rows are exact copies, so any copy represents the id.
    """
    return (forecasts.distinct()
            .withColumn("model_version", F.lower(F.trim(F.col("model_version")))))


def forecast_vs_actual(forecasts: DataFrame, counts: DataFrame) -> DataFrame:
    """Each forecast beside the actual trip count of its location and hour (0 if none).

    ``counts`` is one row per ``(location_id, hour_start)`` with ``demand``.
    Both join keys are used, so a busy zone's forecasts spread over its hours.
    """
    actual = counts.select("location_id", "hour_start", F.col("demand").alias("actual_demand"))
    return (normalize_versions(forecasts)
            .join(actual, ["location_id", "hour_start"], "left")
            .select("forecast_id", "location_id", "hour_start", "model_version", "issued_ts",
                    "predicted_demand",
                    F.coalesce("actual_demand", F.lit(0).cast("long")).alias("actual_demand"))
            .withColumn("error", F.col("predicted_demand") - F.col("actual_demand")))


def accuracy_by_version(pairs: DataFrame) -> DataFrame:
    """Count, MAE, RMSE and bias of each model version's non-NULL forecasts."""
    return (pairs.filter(F.col("predicted_demand").isNotNull())
            .groupBy("model_version")
            .agg(F.count(F.lit(1)).alias("forecasts"),
                 F.avg(F.abs(F.col("error"))).alias("mae"),
                 F.sqrt(F.avg(squared_error("predicted_demand", "actual_demand"))).alias("rmse"),
                 F.avg("error").alias("bias")))


def latest_before_hour(forecasts: DataFrame) -> DataFrame:
    """Per location, hour and version: the last forecast issued by the hour's start.

    Late or empty forecasts are not candidates. Ties on ``issued_ts`` go to
    the larger ``forecast_id``. ``max_by`` is a plain aggregate, so each map
    task already keeps only its best candidate per group. Repeated rows of a
    forecast are identical, so they need no separate deduplication shuffle:
    whichever copy wins carries the same values.
    """
    cand = (forecasts.withColumn("model_version", F.lower(F.trim(F.col("model_version"))))
            .filter(F.col("predicted_demand").isNotNull() & (F.col("issued_ts") <= F.col("hour_start"))))
    best = (cand.groupBy("location_id", "hour_start", "model_version")
            .agg(F.max_by(F.struct("forecast_id", "issued_ts", "predicted_demand"),
                          F.struct("issued_ts", "forecast_id")).alias("best")))
    return best.select("location_id", "hour_start", "model_version", "best.forecast_id",
                       "best.issued_ts", "best.predicted_demand")
