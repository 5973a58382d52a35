"""Feature rows: lags, rolling mean, calendar fields, the NULL drop and the split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import DEFAULT
from hourcast.operators import features as feat
from hourcast.plans.common import (
    ALL_FEATURES_CTE,
    FEATURES_CTE,
    HOURLY_DEMAND_CTE,
    features,
    hourly,
    raw_trips,
    with_ctes,
)


def lag_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand plus the previous observed row's demand of the location."""
    return feat.with_lag(hourly(spark, data_dir), 1, "lag_1h")


def lag_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand plus the demand 24 observed rows earlier."""
    return feat.with_lag(hourly(spark, data_dir), 24, "lag_24h")


def rolling_avg_3h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand plus the mean of up to three preceding rows."""
    return feat.with_trailing_mean(hourly(spark, data_dir), 3, "rolling_avg_3h")


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five model inputs for every zone-hour, before the NULL drop."""
    return feat.demand_features(hourly(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows without a NULL in any column."""
    return feat.drop_incomplete(feat.demand_features(hourly(spark, data_dir)))


def split_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows labelled train or test by the cutoff."""
    return feat.label_split(features(spark, data_dir), DEFAULT.cutoff)


def filter_scoring_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows from the cutoff on: the rows to score."""
    return feat.since(features(spark, data_dir), DEFAULT.cutoff)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips, feature rows and rows to score, as the stages report them.

    The feature and scoring counts come from one aggregate over the feature
    rows.
    """
    raw = raw_trips(spark, data_dir).agg(F.lit("raw").alias("table_name"),
                                         F.count(F.lit(1)).alias("row_count"))
    cut = F.col("hour_start") >= F.lit(DEFAULT.cutoff).cast("timestamp_ntz")
    feats = features(spark, data_dir).agg(F.count(F.lit(1)).alias("features"),
                                          F.count(F.when(cut, 1)).alias("predictions"))
    return raw.unionByName(feats.selectExpr(
        "stack(2, 'features', features, 'predictions', predictions) as (table_name, row_count)"))

LAG_1H_SQL = with_ctes(HOURLY_DEMAND_CTE, """
SELECT *, lag(demand, 1) OVER (PARTITION BY location_id ORDER BY hour_start) AS lag_1h FROM hourly""")

LAG_24H_SQL = with_ctes(HOURLY_DEMAND_CTE, """
SELECT *, lag(demand, 24) OVER (PARTITION BY location_id ORDER BY hour_start) AS lag_24h FROM hourly""")

ROLLING_AVG_3H_SQL = with_ctes(HOURLY_DEMAND_CTE, """
SELECT *, avg(demand) OVER (PARTITION BY location_id ORDER BY hour_start
                            ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_avg_3h
FROM hourly""")

DEMAND_FEATURES_SQL = with_ctes(ALL_FEATURES_CTE, "SELECT * FROM all_features")
DROP_INCOMPLETE_SQL = with_ctes(FEATURES_CTE, "SELECT * FROM features")

SPLIT_BY_TIME_SQL = with_ctes(FEATURES_CTE, """
SELECT *, CASE WHEN hour_start < TIMESTAMP '2019-10-01 00:00:00' THEN 'train' ELSE 'test' END AS split
FROM features""")

FILTER_SCORING_PERIOD_SQL = with_ctes(FEATURES_CTE, """
SELECT * FROM features WHERE hour_start >= TIMESTAMP '2019-10-01 00:00:00'""")

COUNT_ROWS_SQL = with_ctes(FEATURES_CTE, """
SELECT 'raw' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM taxi_trips
UNION ALL SELECT 'features', CAST(count(*) AS BIGINT) FROM features
UNION ALL SELECT 'predictions', CAST(count(*) AS BIGINT) FROM features
          WHERE hour_start >= TIMESTAMP '2019-10-01 00:00:00'""")
