"""Calendar, lag and rolling features over each location's hourly series.

Lags and the rolling mean count **rows** of a location's series, ordered by
hour: an hour without trips has no row, so ``lag_24h`` is the demand 24
observed hours back. Over a gap-filled series (see
:func:`hourcast.operators.demand.fill_hour_gaps`) rows are clock hours.

All window columns share one window specification, so Spark sorts each
location's rows once. A location's series is bounded by its hours (8,760 a
year), so even the busiest zone fits one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.functions.calendar import day_of_week, hour_of_day, ntz

FEATURE_OUTPUT = ("hour_start", "location_id", "borough", "zone", "demand",
                  "hour_of_day", "day_of_week", "lag_1h", "lag_24h", "rolling_avg_3h")


def series_window(key: str = "location_id", order: str = "hour_start") -> Window:
    return Window.partitionBy(key).orderBy(order)


def lag_column(rows: int, value: str = "demand") -> Column:
    return F.lag(value, rows).over(series_window())


def trailing_mean_column(rows: int = 3, value: str = "demand") -> Column:
    """Mean of up to ``rows`` preceding rows, the current row excluded."""
    return F.avg(value).over(series_window().rowsBetween(-rows, -1))


def with_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns({"hour_of_day": hour_of_day(F.col("hour_start")),
                           "day_of_week": day_of_week(F.col("hour_start"))})


def with_lag(df: DataFrame, rows: int, name: str | None = None) -> DataFrame:
    return df.withColumn(name or ("lag_1h" if rows == 1 else f"lag_{rows}h"), lag_column(rows))


def with_trailing_mean(df: DataFrame, rows: int = 3, name: str = "rolling_avg_3h") -> DataFrame:
    return df.withColumn(name, trailing_mean_column(rows))


def demand_features(hourly: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every hourly row plus the five model inputs, nothing dropped.

    ``keep`` names extra input columns to carry through.
    """
    return hourly.select(
        "hour_start", "location_id", "borough", "zone", "demand", *keep,
        hour_of_day(F.col("hour_start")).alias("hour_of_day"),
        day_of_week(F.col("hour_start")).alias("day_of_week"),
        lag_column(1).alias("lag_1h"),
        lag_column(24).alias("lag_24h"),
        trailing_mean_column(3).alias("rolling_avg_3h"),
    )


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no NULL or NaN in ``subset`` (default: every column).

    Over feature rows this removes each location's first 24 rows and every
    location whose borough or zone is unknown.
    """
    return df.na.drop(how="any", subset=subset)


def feature_rows(hourly: DataFrame) -> DataFrame:
    """The stored feature rows: features computed, then incomplete rows dropped."""
    return drop_incomplete(demand_features(hourly))


def label_split(df: DataFrame, cutoff: str) -> DataFrame:
    """Adds ``split``: 'train' before ``cutoff``, otherwise 'test'."""
    return df.withColumn("split", F.when(F.col("hour_start") < ntz(cutoff), "train").otherwise("test"))


def split_by_time(df: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Train rows before ``cutoff`` and test rows at or after it.

    The split comes after the features, so early test rows' lags reach back
    into train hours, as they would when scoring live.
    """
    c = ntz(cutoff)
    return df.filter(F.col("hour_start") < c), df.filter(F.col("hour_start") >= c)


def since(df: DataFrame, start: str) -> DataFrame:
    """Rows from ``start`` on, with no end (the scoring period)."""
    return df.filter(F.col("hour_start") >= ntz(start))
