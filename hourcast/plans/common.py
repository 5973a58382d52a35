"""Loaders shared by the analyses, and the SQL that states their inputs.

The ``*_SQL`` fragments are DuckDB ``WITH`` clauses over the tables
``taxi_trips``, ``taxi_zones`` and ``zone_forecasts``; query modules append a
final ``SELECT`` to state what each analysis returns, and the tests compare
Spark's result with DuckDB's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.config import DEFAULT, DemandConfig
from hourcast.operators.cleaning import clean_trips
from hourcast.operators.demand import hourly_demand
from hourcast.operators.features import feature_rows, since
from hourcast.sources import tables


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.trips(spark, data_dir)


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.zones(spark, data_dir)


def clean(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT) -> DataFrame:
    return clean_trips(raw_trips(spark, data_dir), cfg.year)


def hourly(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT) -> DataFrame:
    return hourly_demand(clean(spark, data_dir, cfg), zone_lookup(spark, data_dir), cfg.max_broadcast_rows)


def features(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT) -> DataFrame:
    return feature_rows(hourly(spark, data_dir, cfg))


def test_rows(spark: SparkSession, data_dir: str, cfg: DemandConfig = DEFAULT) -> DataFrame:
    return since(features(spark, data_dir, cfg), cfg.cutoff)


# --- SQL statements of the inputs -------------------------------------------

CLEAN_TRIPS_CTE = """
clean AS (
    SELECT * FROM taxi_trips
    WHERE passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0
      AND location_id IS NOT NULL
      AND pickup_ts >= TIMESTAMP '2019-01-01 00:00:00'
      AND pickup_ts < TIMESTAMP '2020-01-01 00:00:00'
)"""

NAMED_TRIPS_CTE = CLEAN_TRIPS_CTE + """,
named AS (
    SELECT c.*, z.borough, z.zone
    FROM clean c LEFT JOIN taxi_zones z ON c.location_id = z.location_id
)"""

HOURLY_DEMAND_CTE = NAMED_TRIPS_CTE + """,
hourly AS (
    SELECT date_trunc('hour', pickup_ts) AS hour_start, location_id, borough, zone,
           CAST(count(*) AS BIGINT) AS demand
    FROM named GROUP BY ALL
)"""

ALL_FEATURES_CTE = HOURLY_DEMAND_CTE + """,
all_features AS (
    SELECT hour_start, location_id, borough, zone, demand,
           CAST(hour(hour_start) AS INTEGER) AS hour_of_day,
           CAST(dayofweek(hour_start) + 1 AS INTEGER) AS day_of_week,
           lag(demand, 1) OVER w AS lag_1h,
           lag(demand, 24) OVER w AS lag_24h,
           avg(demand) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_avg_3h
    FROM hourly
    WINDOW w AS (PARTITION BY location_id ORDER BY hour_start)
)"""

FEATURES_CTE = ALL_FEATURES_CTE + """,
features AS (
    SELECT * FROM all_features
    WHERE hour_start IS NOT NULL AND location_id IS NOT NULL AND borough IS NOT NULL
      AND zone IS NOT NULL AND demand IS NOT NULL AND hour_of_day IS NOT NULL
      AND day_of_week IS NOT NULL AND lag_1h IS NOT NULL AND lag_24h IS NOT NULL
      AND rolling_avg_3h IS NOT NULL AND NOT isnan(rolling_avg_3h)
)"""

TEST_ROWS_CTE = FEATURES_CTE + """,
test AS (
    SELECT * FROM features WHERE hour_start >= TIMESTAMP '2019-10-01 00:00:00'
),
scored AS (
    SELECT *, rolling_avg_3h AS prediction FROM test
)"""


def with_ctes(ctes: str, select: str) -> str:
    return "WITH " + ctes.strip() + "\n" + select.strip()
