"""Accuracy of predictions against actual demand, overall and per group."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.functions.metrics import r2, regression_metric_columns, rmse

BASELINES = ("lag_1h", "lag_24h", "rolling_avg_3h")


def naive_predictions(df: DataFrame, source: str = "rolling_avg_3h") -> DataFrame:
    """A naive forecaster: the prediction is an existing feature (default: the 3-row mean)."""
    return df.withColumn("prediction", F.col(source).cast("double"))


def regression_metrics(df: DataFrame, label: str = "demand", prediction: str = "prediction") -> DataFrame:
    """One row: row_count, rmse and r2 over all rows of ``df``."""
    return df.agg(*regression_metric_columns(label, prediction))


def metrics_by(df: DataFrame, keys: Iterable[str], label: str = "demand",
               prediction: str = "prediction", extra=()) -> DataFrame:
    """row_count, rmse and r2 per group (plus any ``extra`` aggregate columns)."""
    keys = list(keys)
    cols = regression_metric_columns(label, prediction)
    return df.groupBy(*keys).agg(cols[0], *extra, *cols[1:])


def baseline_metrics(test: DataFrame, baselines: Iterable[str] = BASELINES,
                     label: str = "demand") -> DataFrame:
    """row_count, rmse and r2 of each naive predictor, one row per baseline.

    All baselines are measured in one pass over ``test``.
    """
    baselines = list(baselines)
    aggs = [F.count(F.lit(1)).alias("n")]
    for b in baselines:
        aggs += [rmse(label, b).alias(f"{b}__rmse"), r2(label, b).alias(f"{b}__r2")]
    stack = "stack({k}, {rows}) as (baseline, row_count, rmse, r2)".format(
        k=len(baselines),
        rows=", ".join(f"'{b}', n, `{b}__rmse`, `{b}__r2`" for b in baselines))
    return test.agg(*aggs).selectExpr(stack)


def metrics_by_zone(scored: DataFrame, label: str = "demand", prediction: str = "prediction") -> DataFrame:
    return (scored.groupBy("location_id", "borough", "zone")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.avg(label).alias("mean_demand"),
                 F.avg(prediction).alias("mean_prediction"),
                 rmse(label, prediction).alias("rmse")))


def residual_bands(scored: DataFrame, quantiles=(0.1, 0.5, 0.9), accuracy: int = 10_000,
                   label: str = "demand", prediction: str = "prediction") -> DataFrame:
    """Per location: row count, mean residual and residual quantiles (demand minus prediction).

    Adding a location's low and high residual quantiles to a prediction gives
    a forecast band. The quantiles come from mergeable sketches, so a busy
    location's residuals are never gathered in one task.
    """
    resid = (F.col(label) - F.col(prediction)).cast("double")
    names = [f"residual_p{int(round(q * 100))}" for q in quantiles]
    out = (scored.groupBy("location_id", "borough", "zone")
           .agg(F.count(F.lit(1)).alias("row_count"), F.avg(resid).alias("mean_residual"),
                F.percentile_approx(resid, list(quantiles), accuracy).alias("q")))
    return out.select("location_id", "borough", "zone", "row_count", "mean_residual",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
