"""Tables kept in one folder for each month, so that a month can be replaced without touching the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTH = "month"


def write_months(df: DataFrame, path: str, time_col: str) -> None:
    """Replace the table at ``path``; its folders are named ``month=201906``.

    Spark sorts what a task writes by folder. Months are gathered in tasks of
    bounded size first, so that no task sorts all the rows it read.
    """
    month = F.year(time_col) * 100 + F.month(time_col)
    df.withColumn(MONTH, month).hint("rebalance", MONTH).write.mode("overwrite").partitionBy(MONTH).parquet(path)


def replace_month(df: DataFrame, path: str, year: int, month: int) -> None:
    """Replace one month's rows by ``df``, which may be empty. Run it again if it was stopped."""
    df.write.mode("overwrite").parquet(f"{path}/{MONTH}={year * 100 + month}")
