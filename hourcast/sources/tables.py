"""Typed access to the three input tables of a data folder.

A data folder holds ``taxi_trips.parquet``, ``taxi_zones.parquet`` and
``zone_forecasts.parquet``. Each reader checks that the columns the pipeline
needs are present and casts every declared column to its declared type, so
later stages never depend on what a writer happened to infer. Columns the
declaration lists but a file lacks are an error when required and NULL
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourcast import schemas


class MissingColumnsError(ValueError):
    """An input lacks columns that the pipeline cannot do without."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType, required: tuple[str, ...] = (),
            what: str = "input") -> DataFrame:
    """Select ``schema``'s columns from ``df`` with their declared types."""
    have = set(df.columns)
    missing = [c for c in required if c not in have]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns {missing}; has {sorted(have)}")
    cols = []
    for f in schema.fields:
        if f.name in have:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip records, one row per record received (copies included)."""
    return conform(spark.read.parquet(path), schemas.TRIPS, schemas.TRIPS_REQUIRED, "trips")


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup: location id, borough, zone and service zone."""
    return conform(spark.read.parquet(path), schemas.ZONES, schemas.ZONES_REQUIRED, "zone lookup")


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), schemas.FORECASTS,
                   ("forecast_id", "location_id", "hour_start", "model_version", "issued_ts"),
                   "forecasts")


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, table_path(data_dir, "taxi_trips"))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zones(spark, table_path(data_dir, "taxi_zones"))


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_forecasts(spark, table_path(data_dir, "zone_forecasts"))
