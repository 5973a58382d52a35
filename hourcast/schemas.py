"""Declared schemas of the input and stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRIPS = _schema(
    ("trip_id", LongType()),
    ("vendor_id", IntegerType()),
    ("pickup_ts", TimestampNTZType()),
    ("dropoff_ts", TimestampNTZType()),
    ("passenger_count", DoubleType()),
    ("trip_distance", DoubleType()),
    ("ratecode_id", IntegerType()),
    ("store_and_fwd_flag", StringType()),
    ("location_id", IntegerType()),
    ("dropoff_location_id", IntegerType()),
    ("payment_type", IntegerType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("received_ts", TimestampNTZType()),
)

# Columns the cleaning rules and the hourly count cannot do without.
TRIPS_REQUIRED = ("pickup_ts", "location_id", "passenger_count", "trip_distance", "fare_amount")

ZONES = _schema(
    ("location_id", IntegerType()),
    ("borough", StringType()),
    ("zone", StringType()),
    ("service_zone", StringType()),
)

ZONES_REQUIRED = ("location_id", "borough", "zone")

ZONE_NAMES = _schema(
    ("location_id", IntegerType()),
    ("borough", StringType()),
    ("zone", StringType()),
)

CLEAN_TRIPS = StructType(TRIPS.fields + [StructField("borough", StringType(), True),
                                         StructField("zone", StringType(), True)])

HOURLY_DEMAND = _schema(
    ("hour_start", TimestampNTZType()),
    ("location_id", IntegerType()),
    ("borough", StringType()),
    ("zone", StringType()),
    ("demand", LongType()),
)

FEATURES = StructType(HOURLY_DEMAND.fields + _schema(
    ("hour_of_day", IntegerType()),
    ("day_of_week", IntegerType()),
    ("lag_1h", LongType()),
    ("lag_24h", LongType()),
    ("rolling_avg_3h", DoubleType()),
).fields)

PREDICTIONS = StructType(HOURLY_DEMAND.fields + [StructField("prediction", DoubleType(), True)])

FORECASTS = _schema(
    ("forecast_id", LongType()),
    ("location_id", IntegerType()),
    ("hour_start", TimestampNTZType()),
    ("predicted_demand", DoubleType()),
    ("model_version", StringType()),
    ("issued_ts", TimestampNTZType()),
)

REJECTED_TRIPS = StructType(TRIPS.fields + [StructField("reasons", ArrayType(StringType()), True)])


def column_names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
