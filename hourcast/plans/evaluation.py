"""Accuracy and report tables over the scoring period.

These analyses measure the naive forecaster that predicts each zone-hour's
``rolling_avg_3h`` (the mean of its three preceding rows). It needs no model,
so the metric and report logic can be checked on its own; the model jobs
apply the same operators to the model's predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import DEFAULT
from hourcast.operators import evaluation, reports
from hourcast.plans.common import TEST_ROWS_CTE, test_rows, with_ctes


def scored_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.naive_predictions(test_rows(spark, data_dir), "rolling_avg_3h")


def metric_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and RMSE over the scoring period."""
    return evaluation.regression_metrics(scored_naive(spark, data_dir)).select("row_count", "rmse")


def metric_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and R² (around the scored rows' own mean) over the scoring period."""
    return evaluation.regression_metrics(scored_naive(spark, data_dir)).select("row_count", "r2")


def metrics_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, RMSE and R² per borough."""
    return evaluation.metrics_by(scored_naive(spark, data_dir), ["borough"])


def metrics_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, mean demand, RMSE and R² per hour of day."""
    return evaluation.metrics_by(scored_naive(spark, data_dir), ["hour_of_day"],
                                 extra=[F.avg("demand").alias("mean_demand")])


def metrics_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, mean actual, mean predicted and RMSE per pickup location."""
    return evaluation.metrics_by_zone(scored_naive(spark, data_dir))


def baseline_lag_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the lag_1h, lag_24h and rolling_avg_3h predictors: the bar to beat."""
    return evaluation.baseline_metrics(test_rows(spark, data_dir))


def borough_mean_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean actual zone-hour demand per borough over the scoring period."""
    return reports.borough_mean_demand(test_rows(spark, data_dir)).select("borough", "row_count", "mean_demand")


def sort_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boroughs ranked by mean actual demand, highest first."""
    return reports.rank_boroughs(reports.borough_mean_demand(test_rows(spark, data_dir)))


def filter_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring-period rows of the report zone, matched by exact name."""
    return reports.for_zone(test_rows(spark, data_dir), DEFAULT.report_zone)


def zone_first_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report zone's earliest 168 scored rows, actual beside predicted."""
    return reports.zone_series(scored_naive(spark, data_dir), DEFAULT.report_zone, DEFAULT.report_rows)


def largest_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 scored zone-hours with the largest absolute error."""
    return reports.largest_errors(scored_naive(spark, data_dir), 20)


def _metric_select(group: str = "") -> str:
    return f"""
SELECT {group + ', ' if group else ''}CAST(count(*) AS BIGINT) AS row_count,
       sqrt(avg(power(demand - prediction, 2))) AS rmse,
       1 - avg(power(demand - prediction, 2)) / nullif(var_pop(demand), 0) AS r2
FROM scored {'GROUP BY ' + group if group else ''}"""


METRIC_RMSE_SQL = with_ctes(TEST_ROWS_CTE, """
SELECT CAST(count(*) AS BIGINT) AS row_count, sqrt(avg(power(demand - prediction, 2))) AS rmse FROM scored""")

METRIC_R2_SQL = with_ctes(TEST_ROWS_CTE, """
SELECT CAST(count(*) AS BIGINT) AS row_count,
       1 - avg(power(demand - prediction, 2)) / nullif(var_pop(demand), 0) AS r2 FROM scored""")

METRICS_BY_BOROUGH_SQL = with_ctes(TEST_ROWS_CTE, _metric_select("borough"))

METRICS_BY_HOUR_OF_DAY_SQL = with_ctes(TEST_ROWS_CTE, """
SELECT hour_of_day, CAST(count(*) AS BIGINT) AS row_count, avg(demand) AS mean_demand,
       sqrt(avg(power(demand - prediction, 2))) AS rmse,
       1 - avg(power(demand - prediction, 2)) / nullif(var_pop(demand), 0) AS r2
FROM scored GROUP BY hour_of_day""")

METRICS_BY_ZONE_SQL = with_ctes(TEST_ROWS_CTE, """
SELECT location_id, borough, zone, CAST(count(*) AS BIGINT) AS row_count,
       avg(demand) AS mean_demand, avg(prediction) AS mean_prediction,
       sqrt(avg(power(demand - prediction, 2))) AS rmse
FROM scored GROUP BY location_id, borough, zone""")

BASELINE_LAG_METRICS_SQL = with_ctes(TEST_ROWS_CTE, " UNION ALL ".join(f"""
SELECT '{b}' AS baseline, CAST(count(*) AS BIGINT) AS row_count,
       sqrt(avg(power(demand - {b}, 2))) AS rmse,
       1 - avg(power(demand - {b}, 2)) / nullif(var_pop(demand), 0) AS r2 FROM test"""
    for b in ("lag_1h", "lag_24h", "rolling_avg_3h")))

BOROUGH_MEAN_DEMAND_SQL = with_ctes(TEST_ROWS_CTE, """
SELECT borough, CAST(count(*) AS BIGINT) AS row_count, avg(demand) AS mean_demand
FROM test WHERE borough IS NOT NULL GROUP BY borough""")

SORT_BOROUGHS_SQL = with_ctes(TEST_ROWS_CTE, """
SELECT CAST(row_number() OVER (ORDER BY mean_demand DESC, borough) AS INTEGER) AS place,
       borough, mean_demand
FROM (SELECT borough, avg(demand) AS mean_demand FROM test WHERE borough IS NOT NULL GROUP BY borough)""")

FILTER_ZONE_SQL = with_ctes(TEST_ROWS_CTE, """
SELECT * FROM test WHERE zone = 'Market Square North'""")

ZONE_FIRST_WEEK_SQL = with_ctes(TEST_ROWS_CTE, """
SELECT hour_start, location_id, demand, prediction FROM scored
WHERE zone = 'Market Square North' ORDER BY hour_start, location_id LIMIT 168""")

LARGEST_PREDICTION_ERRORS_SQL = with_ctes(TEST_ROWS_CTE, """
SELECT CAST(row_number() OVER (ORDER BY abs(demand - prediction) DESC, hour_start, location_id) AS INTEGER) AS place,
       hour_start, location_id, borough, zone, demand, prediction, abs(demand - prediction) AS abs_error
FROM scored ORDER BY abs(demand - prediction) DESC, hour_start, location_id LIMIT 20""")
