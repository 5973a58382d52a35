"""How demand and the model's inputs change over time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.calendar import ntz, pickup_date
from hourcast.sources.workspace import checkpointed

DRIFT_COLUMNS = ("demand", "hour_of_day", "day_of_week", "lag_1h", "lag_24h", "rolling_avg_3h")
#: The largest cumulative deviation that chance gives a series without a shift, at 5%, in standard deviations times the root of its length.
SHIFT_LIMIT = 1.36


def distribution_drift(rows: DataFrame, cutoff: str, columns: tuple[str, ...] = DRIFT_COLUMNS) -> DataFrame:
    """For each month from ``cutoff`` on and each column: means, and the distance of the month's distribution from that of the rows before.

    The distance is the Kolmogorov-Smirnov statistic. Rows are first counted by
    value, so what is put in order is distinct values and not rows.
    """
    period = F.when(F.col("hour_start") < ntz(cutoff), F.lit(None)).otherwise(F.trunc("hour_start", "month"))
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]))
    counts = checkpointed(rows.select(period.cast("date").alias("period"), values.alias("x")).groupBy("period", "x.feature", "x.value").agg(F.count(F.lit(1)).alias("n")))
    months = [r.period for r in counts.select("period").filter("period IS NOT NULL").distinct().collect()]
    train, later = counts.filter("period IS NULL"), counts.filter("period IS NOT NULL")
    none = F.lit(0).cast("long")
    both = (train.select(F.explode(F.array(*map(F.lit, months)).cast("array<date>")).alias("month"), "feature", "value", F.col("n").alias("old"), none.alias("new"))
            .unionByName(later.select(F.col("period").alias("month"), "feature", "value", none.alias("old"), F.col("n").alias("new")))
            .groupBy("month", "feature", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    whole, upto = Window.partitionBy("month", "feature"), Window.partitionBy("month", "feature").orderBy("value")
    share = lambda c: F.sum(c).over(upto) / F.nullif(F.sum(c).over(whole), F.lit(0))
    mean = lambda c: F.sum(F.col("value") * F.col(c)) / F.nullif(F.sum(c), F.lit(0))
    return (both.withColumn("apart", F.abs(share("old") - share("new"))).groupBy("month", "feature")
            .agg(F.sum("new").alias("month_rows"), mean("old").alias("train_mean"), mean("new").alias("month_mean"), F.max("apart").alias("distance")))


def shift_days(demand: np.ndarray, limit: float = SHIFT_LIMIT) -> list[int]:
    """The places in a series at which a new level begins, found by splitting it where its cumulative deviation is largest."""
    found, stretches = [], [(0, len(demand))]
    while stretches:
        start, end = stretches.pop()
        part, n = demand[start:end], end - start
        if n < 2:
            continue
        # n times the deviation is a whole number, so ties are exact.
        apart = np.abs(n * np.cumsum(part)[:-1] - part.sum() * np.arange(1, n))
        k = int(apart.argmax()) + 1
        if apart[k - 1] / n > limit * part.std() * np.sqrt(n):
            found.append(start + k)
            stretches += [(start, start + k), (start + k, end)]
    return sorted(found)


def level_shifts(clean: DataFrame, year: int) -> DataFrame:
    """Days on which a location's daily trips moved to a new level, with the mean before and after.

    Days without trips count as 0. A location's series has a year's days, so one
    task holds it whole.
    """
    first, days = pd.Timestamp(year, 1, 1), 366 if pd.Timestamp(year, 12, 31).dayofyear == 366 else 365

    def run(series: pd.DataFrame) -> pd.DataFrame:
        demand = np.zeros(days, np.int64)
        demand[series.day] = series.trips
        edges = [0, *shift_days(demand), days]
        means = [demand[a:b].mean() for a, b in zip(edges, edges[1:])]
        dates = pd.Series([(first + pd.Timedelta(days=d)).date() for d in edges[1:-1]], dtype=object)
        return pd.DataFrame({"location_id": series.location_id.iloc[0], "shift_date": dates, "mean_before": means[:-1], "mean_after": means[1:]})

    daily = clean.groupBy("location_id", (F.dayofyear(pickup_date(F.col("pickup_ts"))) - 1).alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    return daily.groupBy("location_id").applyInPandas(run, "location_id int, shift_date date, mean_before double, mean_after double")
