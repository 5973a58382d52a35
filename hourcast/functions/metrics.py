"""Regression accuracy as aggregate expressions.

``rmse`` is the root of the mean squared error. ``r2`` is ``1 - SSE/SST`` with
SST around the scored rows' own mean label, which is what Spark's
``RegressionEvaluator`` reports (not a squared correlation). An undefined
value is NULL: both metrics on no rows, and r2 when the label is constant.
All parts are one-pass, mergeable aggregates, so grouped metrics cost one
shuffle of partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _num(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def squared_error(label: str | Column, prediction: str | Column) -> Column:
    return F.pow(_num(label) - _num(prediction), 2)


def rmse(label: str | Column, prediction: str | Column) -> Column:
    return F.sqrt(F.avg(squared_error(label, prediction)))


def r2(label: str | Column, prediction: str | Column) -> Column:
    # mean squared error over population variance == SSE / SST
    return F.lit(1.0) - F.try_divide(F.avg(squared_error(label, prediction)),
                                     F.nullif(F.var_pop(_num(label)), F.lit(0.0)))


def regression_metric_columns(label: str = "demand", prediction: str = "prediction",
                              with_r2: bool = True) -> list[Column]:
    cols = [F.count(F.lit(1)).alias("row_count"), rmse(label, prediction).alias("rmse")]
    if with_r2:
        cols.append(r2(label, prediction).alias("r2"))
    return cols
