"""The demand model: one gradient-boosted tree regressor for all zones.

The pipeline packs the five inputs into a vector and fits boosted
regression trees (squared loss) with demand as the label. Location is not
an input. Training rows are laid out the same way before every fit (hash
partitioned by location and hour, sorted within partitions), which together with the fixed seed makes a refit on the
same rows give the same trees.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.config import DemandConfig


class EmptySplitError(ValueError):
    """A train or test side has no rows."""


def assembler(cols) -> VectorAssembler:
    """Packs ``cols`` in order; a NULL input raises instead of giving a row."""
    return VectorAssembler(inputCols=list(cols), outputCol="features", handleInvalid="error")


def assemble(df: DataFrame, cols) -> DataFrame:
    return assembler(cols).transform(df)


def features_as_array(df: DataFrame, cols, keys=("location_id", "hour_start")) -> DataFrame:
    """The assembled vector shown as ``array<double>`` beside its row keys."""
    return assemble(df, cols).select(*keys, vector_to_array("features").alias("features"))


def make_regressor(cfg: DemandConfig) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol=cfg.label, predictionCol="prediction",
                        maxIter=cfg.max_iter, maxDepth=cfg.max_depth, stepSize=cfg.step_size,
                        minWeightFractionPerNode=cfg.min_leaf_share, minInstancesPerNode=cfg.min_leaf_rows, lossType="squared",
                        seed=cfg.seed)


def fit_partition_count(rows: int, cfg: DemandConfig) -> int:
    """Partitions for ``rows`` training rows: at least ``cfg.fit_partitions``."""
    return max(cfg.fit_partitions, math.ceil(rows / cfg.rows_per_fit_partition))


def training_layout(rows: DataFrame, cfg: DemandConfig, row_count: int | None = None) -> DataFrame:
    """The row layout that makes fitting repeatable: it depends on the rows only."""
    n = fit_partition_count(rows.count() if row_count is None else row_count, cfg)
    return rows.repartition(n, "location_id", "hour_start").sortWithinPartitions("location_id", "hour_start")


def require_rows(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise EmptySplitError(f"{what} has no rows")


def fit_model(train: DataFrame, cfg: DemandConfig, row_count: int | None = None) -> PipelineModel:
    """Fits assembly and trees together on ``train``; raises on an empty train side.

    ``row_count`` saves a pass over ``train`` when the caller already knows it.
    """
    n = train.count() if row_count is None else row_count
    if n == 0:
        raise EmptySplitError("train split has no rows")
    cols = [*cfg.feature_columns, cfg.label, "location_id", "hour_start"]
    rows = training_layout(train.select(*cols), cfg, n).persist()
    try:
        return Pipeline(stages=[assembler(cfg.feature_columns), make_regressor(cfg)]).fit(rows)
    finally:
        rows.unpersist()


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` plus ``prediction``, neither rounded nor clamped."""
    return model.transform(df).drop("features")


def save_model(model: PipelineModel, path: str, overwrite: bool = True) -> None:
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


@dataclass(frozen=True)
class RootSplit:
    feature: str
    threshold: float


_SPLIT = re.compile(r"If \(feature (\d+) <= ([-+0-9.eE]+|-?Infinity|NaN)\)")


def root_split(model: PipelineModel, cols) -> RootSplit:
    """The first tree's root test ``feature <= threshold``."""
    trees = model.stages[-1].trees
    m = _SPLIT.search(trees[0].toDebugString)
    if not m:
        raise ValueError("the first tree has no split")
    return RootSplit(list(cols)[int(m.group(1))], float(m.group(2)))


def split_summary(train: DataFrame, split: RootSplit, label: str = "demand") -> DataFrame:
    """Side means and the total squared deviation of ``label`` around them.

    Computed from the rows, not from the model, so it is exact.
    """
    side = F.col(split.feature) <= F.lit(split.threshold)
    stats = (train.groupBy(side.alias("left"))
             .agg(F.avg(label).alias("mean"), (F.var_pop(label) * F.count(F.lit(1))).alias("sse")))
    return stats.agg(
        F.lit(split.feature).alias("feature"),
        F.lit(split.threshold).cast("double").alias("threshold"),
        F.max(F.when(F.col("left"), F.col("mean"))).alias("left_mean"),
        F.max(F.when(~F.col("left"), F.col("mean"))).alias("right_mean"),
        F.sum("sse").alias("train_sse"))
