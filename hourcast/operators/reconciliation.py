"""Forecasts of locations and of their boroughs, adjusted so that they add up.

The gap between a borough's own forecast and the sum of its locations' forecasts
is shared out in proportion to each forecast's error variance: those that were
less reliable so far move more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.metrics import squared_error


def borough_series(zone_hours: DataFrame) -> DataFrame:
    """Demand per borough and hour as a series like a location's: the borough's name stands for id and zone."""
    return (zone_hours.groupBy("hour_start", "borough").agg(F.sum("demand").alias("demand"))
            .select("hour_start", F.col("borough").alias("location_id"), "borough", F.col("borough").alias("zone"), "demand"))


def error_variances(scored: DataFrame, key: str, name: str) -> DataFrame:
    """The mean squared error of each ``key`` as ``name``; the row whose key is NULL holds that of all rows."""
    return (scored.groupBy(key).agg(F.sum(squared_error("demand", "prediction")).alias("total"), F.count(F.lit(1)).alias("n"))
            .rollup(key).agg((F.sum("total") / F.sum("n")).alias(name)))


def with_variance(rows: DataFrame, variances: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with the variance of their ``key``, or that of all rows where the key has none."""
    overall = variances.filter(F.col(key).isNull()).first()
    return (rows.join(variances.filter(F.col(key).isNotNull()), key, "left")
            .withColumn(name, F.coalesce(name, F.lit(overall[name] if overall else None).cast("double"))))


def reconcile(zones: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Adds ``reconciled`` and ``reconciled_borough``, which add up per borough and hour.

    ``zones`` has ``prediction`` and ``error_variance`` per location and hour, ``boroughs`` has
    ``borough_prediction`` and ``borough_error_variance`` per borough and hour. Hours without a borough forecast
    are left out. Where no forecast ever erred, the locations' forecasts stay and their sum is the borough's.
    """
    hour = Window.partitionBy("borough", "hour_start")
    summed = F.sum("prediction").over(hour)
    total = F.col("borough_error_variance") + F.sum("error_variance").over(hour)
    rows = (zones.join(boroughs, ["borough", "hour_start"])
            .withColumns({"summed": summed, "share": (F.col("borough_prediction") - summed) / F.when(total != 0, total)}))
    return (rows.withColumns({
        "reconciled": F.coalesce(F.col("prediction") + F.col("share") * F.col("error_variance"), "prediction"),
        "reconciled_borough": F.coalesce(F.col("borough_prediction") - F.col("share") * F.col("borough_error_variance"), "summed")})
        .select("hour_start", "location_id", "borough", "demand", "prediction", "error_variance",
                "borough_prediction", "borough_error_variance", "reconciled", "reconciled_borough"))
