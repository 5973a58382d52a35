"""The report tables behind the borough chart and the zone comparison chart.

Everything is aggregated or limited on the cluster; only the small results
would ever reach a single machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def borough_mean_demand(scored: DataFrame) -> DataFrame:
    """Mean actual demand per named borough over zone-hour rows (not a per-hour total)."""
    return (scored.filter(F.col("borough").isNotNull())
            .groupBy("borough")
            .agg(F.count(F.lit(1)).alias("row_count"), F.avg("demand").alias("mean_demand")))


def rank_boroughs(means: DataFrame) -> DataFrame:
    """``place`` 1.. by mean demand, highest first; ties by borough name (binary order).

    The input has one row per borough, so the global ordering is tiny.
    """
    w = Window.orderBy(F.desc("mean_demand"), F.asc("borough"))
    return means.select(F.row_number().over(w).alias("place"), "borough", "mean_demand")


def for_zone(df: DataFrame, zone: str) -> DataFrame:
    """Rows whose zone name equals ``zone`` exactly (case, blanks and accents matter)."""
    return df.filter(F.col("zone") == F.lit(zone))


def zone_series(scored: DataFrame, zone: str, rows: int = 168) -> DataFrame:
    """The earliest ``rows`` rows of a zone by hour then location, actual beside predicted."""
    return (for_zone(scored, zone)
            .orderBy("hour_start", "location_id").limit(rows)
            .select("hour_start", "location_id", "demand", "prediction"))


def largest_errors(scored: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rows with the largest absolute error, ranked from 1."""
    order = [F.desc("abs_error"), F.asc("hour_start"), F.asc("location_id")]
    top = (scored.withColumn("abs_error", F.abs(F.col("demand") - F.col("prediction")))
           .orderBy(*order).limit(n))
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("place"),
                      "hour_start", "location_id", "borough", "zone", "demand", "prediction",
                      "abs_error")
