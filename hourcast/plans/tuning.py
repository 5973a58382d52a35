"""Choosing the demand model's settings, and replacing a saved model by a better one.

Both fit on earlier rows and judge on later ones, so that no row is ever judged
by a model that has seen it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hourcast.config import DEFAULT, DemandConfig
from hourcast.functions.calendar import ntz
from hourcast.functions.metrics import r2, rmse
from hourcast.operators import features as feat, model as mdl
from hourcast.plans.jobs import StagePaths, current_model_path, input_paths, promote_model, run_features, run_ingest, run_train
from hourcast.sources import new_run_dir, read_feature_store

#: (depth of a tree at most, training rows in a leaf at least)
SETTINGS = ((3, 1), (3, 200), (5, 1), (5, 200))
VALIDATION_START = "2019-08-01 00:00:00"
RETRAIN_UNTIL = "2019-12-01 00:00:00"
TUNING = "max_depth int, min_leaf_rows int, validation_rows long, validation_rmse double, chosen boolean, test_rmse double"
PROMOTION = "model string, train_rows long, test_rows long, rmse double, r2 double, promoted boolean"


def _measured(model, rows: DataFrame) -> Row:
    return mdl.score(model, rows).agg(F.count(F.lit(1)).alias("n"), rmse("demand", "prediction").alias("rmse"), r2("demand", "prediction").alias("r2")).first()


def tune(spark: SparkSession, paths: StagePaths, settings: Sequence[tuple[int, int]] = SETTINGS, validation_start: str = VALIDATION_START,
         cfg: DemandConfig = DEFAULT, parallelism: int = 2) -> list[tuple]:
    """Fits each setting on rows before ``validation_start`` and measures it on those from there to the cutoff.

    The setting with the least error is fitted anew on all rows before the
    cutoff, saved as the run's model, and measured on the rows after it, which
    had no part in the choice. Ties go to flatter trees, then to larger leaves.
    Fits are independent Spark jobs, submitted from a few threads.
    """
    before, test = feat.split_by_time(read_feature_store(spark, paths.features), cfg.cutoff)
    train, validation = feat.split_by_time(before, validation_start)
    for rows, what in ((train, "training period"), (validation, "validation period"), (test, "test period")):
        mdl.require_rows(rows, what)
    configs = [cfg.with_(max_depth=depth, min_leaf_rows=rows, min_leaf_share=0.0) for depth, rows in settings]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        measures = list(pool.map(lambda c: _measured(mdl.fit_model(train, c), validation), configs))
    best = min(range(len(configs)), key=lambda i: (measures[i].rmse, configs[i].max_depth, -configs[i].min_leaf_rows))
    chosen = mdl.fit_model(before, configs[best])
    mdl.save_model(chosen, paths.model)
    if current_model_path(spark, paths) != paths.model:
        promote_model(spark, paths, "model")
    error = _measured(chosen, test).rmse
    return [(c.max_depth, c.min_leaf_rows, m.n, m.rmse, i == best, error if i == best else None) for i, (c, m) in enumerate(zip(configs, measures))]


def retrain(spark: SparkSession, paths: StagePaths, until: str = RETRAIN_UNTIL, cfg: DemandConfig = DEFAULT) -> list[tuple]:
    """Fits a candidate on all rows before ``until`` and puts it in the current model's place if it forecasts the rows after that better.

    The candidate is saved in a folder of its own before it is promoted, so the
    current model is never overwritten.
    """
    rows = read_feature_store(spark, paths.features)
    newer, test = feat.split_by_time(rows, until)
    mdl.require_rows(test, "test period")
    current = _measured(mdl.load_model(current_model_path(spark, paths)), test)
    newer_rows = newer.count()
    candidate_model = mdl.fit_model(newer, cfg, newer_rows)
    candidate = _measured(candidate_model, test)
    better = candidate.rmse < current.rmse
    if better:
        folder = f"model-{uuid.uuid4().hex[:12]}"
        mdl.save_model(candidate_model, f"{paths.root}/{folder}")
        promote_model(spark, paths, folder)
    current_rows = rows.filter(F.col("hour_start") < ntz(cfg.cutoff)).count()
    return [("current", current_rows, current.n, current.rmse, current.r2, not better), ("candidate", newer_rows, candidate.n, candidate.rmse, candidate.r2, better)]


def _with_features(spark: SparkSession, data_dir: str, name: str) -> StagePaths:
    paths = StagePaths(new_run_dir(spark, name))
    run_ingest(spark, *input_paths(data_dir), paths)
    run_features(spark, paths)
    return paths


def job_tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four settings of the demand model, their validation errors, and the chosen one's test error."""
    return spark.createDataFrame(tune(spark, _with_features(spark, data_dir, "job_tune_model")), TUNING)


def job_retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved model and one retrained on two more months, compared on December; the better one stays in use."""
    paths = _with_features(spark, data_dir, "job_retrain_and_promote")
    run_train(spark, paths)
    return spark.createDataFrame(retrain(spark, paths), PROMOTION)
