"""Trip counts per zone and time: hourly, daily, per borough, per weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.calendar import day_of_week, hour_of_day, hour_start, pickup_date
from hourcast.operators.zones import require_unique_ids, zone_names

HOURLY_COLUMNS = ("hour_start", "location_id", "borough", "zone", "demand")


def _names(zones: DataFrame, max_broadcast_rows: int) -> DataFrame:
    names = zone_names(zones)
    return F.broadcast(names) if require_unique_ids(zones).rows <= max_broadcast_rows else names


def with_hour_start(clean: DataFrame, ts: str = "pickup_ts") -> DataFrame:
    return clean.withColumn("hour_start", hour_start(F.col(ts)))


def hourly_counts(clean: DataFrame, ts: str = "pickup_ts") -> DataFrame:
    """Trips per ``(location_id, hour_start)``; hours without trips have no row.

    Grouping on location and hour (not location alone) spreads the busiest
    zone's hours over many reducers, and partial aggregation shrinks each
    map task's output to one row per zone-hour it saw.
    """
    return (clean.groupBy("location_id", hour_start(F.col(ts)).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("demand")))


def hourly_demand(clean: DataFrame, zones: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Trips per hour, location, borough and zone.

    Counting before naming gives the same rows as naming every trip first,
    because each location id has at most one lookup row; the join then
    touches zone-hours instead of trips. Unknown ids keep NULL names.
    """
    counts = hourly_counts(clean)
    return (counts.join(_names(zones, max_broadcast_rows), "location_id", "left")
            .select(*HOURLY_COLUMNS))


def hourly_demand_named(named_clean: DataFrame) -> DataFrame:
    """Hourly demand from trips that already carry borough and zone."""
    return (named_clean
            .groupBy(hour_start(F.col("pickup_ts")).alias("hour_start"), "location_id", "borough", "zone")
            .agg(F.count(F.lit(1)).alias("demand"))
            .select(*HOURLY_COLUMNS))


def fill_hour_gaps(hourly: DataFrame) -> DataFrame:
    """Every clock hour from each location's first to last hour with trips.

    Missing hours get demand 0 and the location's names.
    """
    location = Window.partitionBy("location_id", "borough", "zone").orderBy("hour_start")
    hour = F.expr("INTERVAL 1 HOUR")
    # Each row also stands for the empty hours up to the location's next row.
    until = F.coalesce(F.lead("hour_start").over(location) - hour, F.col("hour_start"))
    return (hourly.withColumn("until", until)
            .select(F.explode(F.sequence("hour_start", "until", hour)).alias("hour"), "hour_start", "location_id", "borough", "zone", "demand")
            .select(F.col("hour").alias("hour_start"), "location_id", "borough", "zone",
                    F.when(F.col("hour") == F.col("hour_start"), F.col("demand")).otherwise(F.lit(0).cast("long")).alias("demand")))


def daily_demand(clean: DataFrame, zones: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Trips per pickup date and location, with the location's names."""
    counts = (clean.groupBy(pickup_date(F.col("pickup_ts")).alias("pickup_date"), "location_id")
              .agg(F.count(F.lit(1)).alias("trips")))
    return (counts.join(_names(zones, max_broadcast_rows), "location_id", "left")
            .select("pickup_date", "location_id", "borough", "zone", "trips"))


def _hourly_by_name(clean: DataFrame, zones: DataFrame, name: str, out: str,
                    max_broadcast_rows: int) -> DataFrame:
    """Trips per hour and one lookup column (``name``), counted as ``out``.

    With a broadcastable lookup the name is attached map-side and the only
    shuffle carries partial counts keyed by hour and name. Otherwise trips
    are first counted per zone-hour, so the shuffled join sees one row per
    zone-hour and a busy zone cannot skew it.
    """
    names = zones.select("location_id", name)
    hourly_trips = clean.select("location_id", hour_start(F.col("pickup_ts")).alias("hour_start"))
    if require_unique_ids(zones).rows <= max_broadcast_rows:
        return (hourly_trips.join(F.broadcast(names), "location_id", "left")
                .groupBy("hour_start", name).agg(F.count(F.lit(1)).alias(out)))
    return (hourly_counts(clean).join(names, "location_id", "left")
            .groupBy("hour_start", name).agg(F.sum("demand").alias(out)))


def borough_hourly_demand(clean: DataFrame, zones: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Trips per hour and borough; unknown ids form the NULL borough."""
    return _hourly_by_name(clean, zones, "borough", "trips", max_broadcast_rows)


def service_zone_hourly_demand(clean: DataFrame, zones: DataFrame,
                               max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Trips per hour and service zone (Core, Outer, Airport); unknown ids form NULL."""
    return _hourly_by_name(clean, zones, "service_zone", "trips", max_broadcast_rows)


def weekday_hour_profile(hourly: DataFrame) -> DataFrame:
    """Trips, zone-hour rows and mean zone-hour demand per weekday and hour of day."""
    return (hourly.groupBy(day_of_week(F.col("hour_start")).alias("day_of_week"),
                           hour_of_day(F.col("hour_start")).alias("hour_of_day"))
            .agg(F.sum("demand").alias("trips"), F.count(F.lit(1)).alias("zone_hours"))
            .withColumn("mean_demand", F.col("trips") / F.col("zone_hours")))


def top_locations(clean: DataFrame, zones: DataFrame, n: int = 10,
                  max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """The ``n`` locations with most trips; ties by lower id. ``place`` counts from 1."""
    counts = clean.groupBy("location_id").agg(F.count(F.lit(1)).alias("trips"))
    top = counts.orderBy(F.desc("trips"), F.asc("location_id")).limit(n)
    ranked = top.withColumn(
        "place", F.row_number().over(Window.orderBy(F.desc("trips"), F.asc("location_id"))))
    return (ranked.join(_names(zones, max_broadcast_rows), "location_id", "left")
            .select("place", "location_id", "borough", "zone", "trips"))


def demand_anomalies(hourly: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Zone-hours whose demand is far above the location's usual level for that slot.

    The usual level and spread are the mean and population standard deviation
    of the location's zone-hour demand on the same weekday and hour of day
    (its weekly profile: at most 168 rows per location, so the profile join
    is small and keyed). A row is flagged when its demand exceeds the mean by
    more than ``threshold`` spreads.
    """
    slot = hourly.withColumns({"day_of_week": day_of_week(F.col("hour_start")),
                               "hour_of_day": hour_of_day(F.col("hour_start"))})
    profile = (slot.groupBy("location_id", "day_of_week", "hour_of_day")
               .agg(F.avg("demand").alias("usual_demand"), F.stddev_pop("demand").alias("spread")))
    return (slot.join(profile, ["location_id", "day_of_week", "hour_of_day"])
            .filter((F.col("spread") > 0)
                    & (F.col("demand") > F.col("usual_demand") + F.lit(threshold) * F.col("spread")))
            .select("hour_start", "location_id", "borough", "zone", "demand", "usual_demand", "spread",
                    ((F.col("demand") - F.col("usual_demand")) / F.col("spread")).alias("z_score")))


def hour_coverage(hourly: DataFrame) -> DataFrame:
    """Per location: hours with trips, first and last such hour, and the share of
    the clock hours between them that had any trip.

    A low share marks a sparse series, where a row-based lag of 24 reaches
    far more than a day back.
    """
    return (hourly.groupBy("location_id", "borough", "zone")
            .agg(F.count(F.lit(1)).alias("hours_with_trips"),
                 F.min("hour_start").alias("first_hour"), F.max("hour_start").alias("last_hour"))
            .withColumn("span_hours", F.timestamp_diff("HOUR", F.col("first_hour"), F.col("last_hour")) + 1)
            .withColumn("coverage", F.col("hours_with_trips") / F.col("span_hours")))
