"""Analyses of the raw trip feed: cleaning, quarantine and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.config import DEFAULT
from hourcast.operators import cleaning, quality
from hourcast.plans.common import CLEAN_TRIPS_CTE, raw_trips, with_ctes
from hourcast.sources import new_run_dir, read_table, write_table
from hourcast.sources.tables import table_path
from hourcast import schemas


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with passenger count, distance and fare all above zero."""
    return cleaning.keep_positive(raw_trips(spark, data_dir))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that name a pickup location."""
    return cleaning.keep_not_null(raw_trips(spark, data_dir))


def filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips picked up in the configured calendar year."""
    return cleaning.keep_year(raw_trips(spark, data_dir), DEFAULT.year)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips passing every cleaning rule; copies are kept."""
    return cleaning.clean_trips(raw_trips(spark, data_dir), DEFAULT.year)


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's pickup year, misdated years included."""
    return cleaning.with_pickup_year(raw_trips(spark, data_dir))


def cleaning_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each rule, and rows failing any, for data-quality monitoring."""
    return cleaning.cleaning_rule_counts(raw_trips(spark, data_dir), DEFAULT.year)


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantines failing rows in their own table and reads it back."""
    path = new_run_dir(spark, "rejected_trips") + "/rejected"
    write_table(cleaning.rejected_trips(raw_trips(spark, data_dir), DEFAULT.year), path)
    return read_table(spark, path, schemas.REJECTED_TRIPS)


def describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trip table's columns and types as rows."""
    return quality.describe_schema(spark, spark.read.parquet(table_path(data_dir, "taxi_trips")))


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids received more than once, with their number of copies."""
    return quality.duplicate_records(raw_trips(spark, data_dir).select("trip_id"))


def late_trip_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month: records, records received over an hour after drop-off, longest delay."""
    return quality.late_arrivals(raw_trips(spark, data_dir), DEFAULT.year)


_POSITIVE = "passenger_count > 0 AND trip_distance > 0 AND fare_amount > 0"
_YEAR = ("pickup_ts >= TIMESTAMP '2019-01-01 00:00:00' "
         "AND pickup_ts < TIMESTAMP '2020-01-01 00:00:00'")

FILTER_POSITIVE_SQL = f"SELECT * FROM taxi_trips WHERE {_POSITIVE}"
FILTER_NOT_NULL_SQL = "SELECT * FROM taxi_trips WHERE location_id IS NOT NULL"
FILTER_YEAR_SQL = f"SELECT * FROM taxi_trips WHERE {_YEAR}"
CLEAN_TRIPS_SQL = with_ctes(CLEAN_TRIPS_CTE, "SELECT * FROM clean")
EXTRACT_YEAR_SQL = "SELECT trip_id, pickup_ts, CAST(year(pickup_ts) AS INTEGER) AS pickup_year FROM taxi_trips"

_RULES = {
    "passenger": "passenger_count > 0",
    "distance": "trip_distance > 0",
    "fare": "fare_amount > 0",
    "location": "location_id IS NOT NULL",
    "year": _YEAR,
}
_FAIL = {k: f"NOT coalesce({v}, false)" for k, v in _RULES.items()}

CLEANING_RULE_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT '{k}' AS rule, CAST(count(*) FILTER (WHERE {v}) AS BIGINT) AS failing_rows FROM taxi_trips"
     for k, v in _FAIL.items()]
    + ["SELECT 'clean' AS rule, CAST(count(*) FILTER (WHERE "
       + " OR ".join(_FAIL.values()) + ") AS BIGINT) AS failing_rows FROM taxi_trips"])

REJECTED_TRIPS_SQL = (
    "SELECT *, list_filter(["
    + ", ".join(f"CASE WHEN {v} THEN '{k}' END" for k, v in _FAIL.items())
    + "], lambda x: x IS NOT NULL) AS reasons FROM taxi_trips WHERE "
    + " OR ".join(_FAIL.values()))

DUPLICATE_TRIP_ROWS_SQL = """
SELECT trip_id, CAST(count(*) AS BIGINT) AS copies FROM taxi_trips
GROUP BY trip_id HAVING count(*) > 1"""

LATE_TRIP_ARRIVALS_SQL = f"""
SELECT CAST(month(pickup_ts) AS INTEGER) AS pickup_month,
       CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE date_diff('microsecond', dropoff_ts, received_ts) > 3600000000) AS BIGINT) AS late_trips,
       max(date_diff('microsecond', dropoff_ts, received_ts) / 3.6e9) AS max_delay_hours
FROM taxi_trips WHERE {_YEAR}
GROUP BY 1"""
