"""Approximate summaries built from mergeable sketches.

Both aggregates keep a fixed-size sketch per group and merge partial
sketches across tasks, so their cost per group does not grow with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.calendar import pickup_date


def demand_quantiles_by_borough(hourly: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                accuracy: int = 10_000) -> DataFrame:
    """Exact zone-hour count and approximate demand quantiles per named borough.

    ``accuracy`` bounds the rank error by ``1/accuracy`` of the group's rows.
    """
    q = F.percentile_approx("demand", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    out = (hourly.filter(F.col("borough").isNotNull())
           .groupBy("borough")
           .agg(F.count(F.lit(1)).alias("zone_hours"), q.alias("q")))
    return out.select("borough", "zone_hours",
                      *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def distinct_locations_per_day(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Trips (exact) and an estimate of distinct pickup locations per day."""
    return (clean.groupBy(pickup_date(F.col("pickup_ts")).alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct("location_id", rsd).alias("distinct_locations")))
