"""Changes in demand and in the model's inputs, and where cabs go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourcast.config import DEFAULT
from hourcast.operators import flows, monitoring
from hourcast.operators.zones import with_zones
from hourcast.plans.common import CLEAN_TRIPS_CTE, FEATURES_CTE, clean, features, with_ctes, zone_lookup


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far demand and each model input have moved from the training rows, for each month since."""
    return monitoring.distribution_drift(features(spark, data_dir), DEFAULT.cutoff)


def demand_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a location's daily trips moved to a new level."""
    return monitoring.level_shifts(clean(spark, data_dir), DEFAULT.year)


def zone_cab_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-offs against pickups in each zone and hour."""
    balance = flows.cab_balance(clean(spark, data_dir))
    return with_zones(balance, zone_lookup(spark, data_dir), DEFAULT.max_broadcast_rows).select(
        "location_id", "hour_start", "borough", "zone", "pickups", "dropoffs", "balance")


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones by how often a cab that keeps taking trips ends up there."""
    shares = flows.flow_shares(clean(spark, data_dir))
    return with_zones(shares, zone_lookup(spark, data_dir), DEFAULT.max_broadcast_rows).select(
        "location_id", "borough", "zone", "trips_out", "trips_in", "flow_share")


ZONE_CAB_BALANCE_SQL = with_ctes(CLEAN_TRIPS_CTE + """,
ends AS (
    SELECT location_id, date_trunc('hour', pickup_ts) AS hour_start, 1 AS pickups, 0 AS dropoffs FROM clean
    UNION ALL
    SELECT dropoff_location_id, date_trunc('hour', dropoff_ts), 0, 1 FROM clean WHERE dropoff_location_id IS NOT NULL
)""", """
SELECT e.location_id, hour_start, borough, zone, CAST(sum(pickups) AS BIGINT) AS pickups, CAST(sum(dropoffs) AS BIGINT) AS dropoffs,
       CAST(sum(dropoffs) - sum(pickups) AS BIGINT) AS balance
FROM ends e LEFT JOIN taxi_zones z ON e.location_id = z.location_id GROUP BY ALL""")

FEATURE_DRIFT_BY_MONTH_SQL = with_ctes(FEATURES_CTE + """,
long AS (
    SELECT CASE WHEN hour_start >= TIMESTAMP '2019-10-01 00:00:00' THEN CAST(date_trunc('month', hour_start) AS DATE) END AS period,
           unnest(['demand', 'hour_of_day', 'day_of_week', 'lag_1h', 'lag_24h', 'rolling_avg_3h']) AS feature,
           unnest([CAST(demand AS DOUBLE), hour_of_day, day_of_week, lag_1h, lag_24h, rolling_avg_3h]) AS v
    FROM features
),
train AS (SELECT * FROM long WHERE period IS NULL),
later AS (SELECT * FROM long WHERE period IS NOT NULL),
points AS (
    SELECT DISTINCT m.month, a.feature, a.v
    FROM (SELECT DISTINCT period AS month FROM later) m JOIN long a ON a.period IS NULL OR a.period = m.month
),
old AS (SELECT feature, v, count(*) AS n FROM train GROUP BY ALL),
new AS (SELECT period AS month, feature, v, count(*) AS n FROM later GROUP BY ALL),
shares AS (
    SELECT p.month, p.feature, p.v,
           sum(coalesce(o.n, 0)) OVER upto / sum(coalesce(o.n, 0)) OVER whole AS old_share,
           sum(coalesce(w.n, 0)) OVER upto / sum(coalesce(w.n, 0)) OVER whole AS new_share
    FROM points p LEFT JOIN old o ON p.feature = o.feature AND p.v = o.v
    LEFT JOIN new w ON p.month = w.month AND p.feature = w.feature AND p.v = w.v
    WINDOW upto AS (PARTITION BY p.month, p.feature ORDER BY p.v), whole AS (PARTITION BY p.month, p.feature)
),
apart AS (SELECT month, feature, max(abs(old_share - new_share)) AS distance FROM shares GROUP BY ALL)""", """
SELECT l.period AS month, l.feature, count(*) AS month_rows,
       (SELECT avg(t.v) FROM train t WHERE t.feature = l.feature) AS train_mean, avg(l.v) AS month_mean, any_value(a.distance) AS distance
FROM later l JOIN apart a ON l.period = a.month AND l.feature = a.feature GROUP BY l.period, l.feature""")
