"""Stored forecasts of earlier models against actual demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.operators import forecasts as fc
from hourcast.operators.demand import hourly_counts
from hourcast.plans.common import CLEAN_TRIPS_CTE, clean, with_ctes
from hourcast.sources import tables


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.forecast_vs_actual(tables.forecasts(spark, data_dir), hourly_counts(clean(spark, data_dir)))


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct forecast beside the actual trip count of its zone and hour."""
    return _pairs(spark, data_dir)


def forecast_accuracy_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, MAE, RMSE and bias per model version."""
    return fc.accuracy_by_version(_pairs(spark, data_dir))


def latest_forecast_per_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, hour and version, the last forecast issued before the hour began."""
    return fc.latest_before_hour(tables.forecasts(spark, data_dir))


_FORECASTS_CTE = CLEAN_TRIPS_CTE + """,
actual AS (
    SELECT location_id, date_trunc('hour', pickup_ts) AS hour_start, CAST(count(*) AS BIGINT) AS demand
    FROM clean GROUP BY ALL
),
fc AS (
    SELECT forecast_id, any_value(location_id) AS location_id, any_value(hour_start) AS hour_start,
           any_value(lower(trim(model_version))) AS model_version, any_value(issued_ts) AS issued_ts,
           any_value(predicted_demand) AS predicted_demand
    FROM zone_forecasts GROUP BY forecast_id
),
pairs AS (
    SELECT f.forecast_id, f.location_id, f.hour_start, f.model_version, f.issued_ts, f.predicted_demand,
           CAST(coalesce(a.demand, 0) AS BIGINT) AS actual_demand,
           f.predicted_demand - coalesce(a.demand, 0) AS error
    FROM fc f LEFT JOIN actual a ON f.location_id = a.location_id AND f.hour_start = a.hour_start
)"""

FORECAST_VS_ACTUAL_SQL = with_ctes(_FORECASTS_CTE, "SELECT * FROM pairs")

FORECAST_ACCURACY_BY_VERSION_SQL = with_ctes(_FORECASTS_CTE, """
SELECT model_version, CAST(count(*) AS BIGINT) AS forecasts, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse, avg(error) AS bias
FROM pairs WHERE predicted_demand IS NOT NULL GROUP BY model_version""")

LATEST_FORECAST_PER_ZONE_HOUR_SQL = with_ctes(_FORECASTS_CTE, """
SELECT location_id, hour_start, model_version, forecast_id, issued_ts, predicted_demand
FROM (SELECT *, row_number() OVER (PARTITION BY location_id, hour_start, model_version
                                   ORDER BY issued_ts DESC, forecast_id DESC) AS rn
      FROM fc WHERE predicted_demand IS NOT NULL AND issued_ts <= hour_start)
WHERE rn = 1""")
