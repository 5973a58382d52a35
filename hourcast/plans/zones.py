"""Analyses of the zone lookup and of the join that names pickup zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.config import DEFAULT
from hourcast.operators import zones as zone_ops
from hourcast.plans.common import NAMED_TRIPS_CTE, clean, with_ctes, zone_lookup


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup narrowed to location id, borough and zone."""
    return zone_ops.zone_names(zone_lookup(spark, data_dir))


def join_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with borough and zone; unknown ids keep NULL names."""
    return zone_ops.with_zones(clean(spark, data_dir), zone_lookup(spark, data_dir),
                               DEFAULT.max_broadcast_rows)


def unmatched_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup ids of clean trips that the lookup lacks, with trip counts."""
    return zone_ops.unmatched_locations(clean(spark, data_dir), zone_lookup(spark, data_dir),
                                        DEFAULT.max_broadcast_rows)


def zone_lookup_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location ids on more than one lookup row; ingestion stops if any."""
    return zone_ops.lookup_duplicates(zone_lookup(spark, data_dir))


PROJECT_COLUMNS_SQL = "SELECT location_id, borough, zone FROM taxi_zones"
JOIN_ZONES_SQL = with_ctes(NAMED_TRIPS_CTE, "SELECT * FROM named")
UNMATCHED_PICKUP_LOCATIONS_SQL = with_ctes(NAMED_TRIPS_CTE, """
SELECT location_id, CAST(count(*) AS BIGINT) AS trips FROM clean
WHERE location_id NOT IN (SELECT location_id FROM taxi_zones WHERE location_id IS NOT NULL)
GROUP BY location_id""")
ZONE_LOOKUP_DUPLICATES_SQL = """
SELECT location_id, CAST(count(*) AS BIGINT) AS row_count FROM taxi_zones
GROUP BY location_id HAVING count(*) > 1"""
