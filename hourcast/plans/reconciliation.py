"""Zone and borough forecasts of one run that add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import schemas
from hourcast.config import DEFAULT, DemandConfig
from hourcast.operators import features as feat, model as mdl, reconciliation as rec
from hourcast.plans.jobs import StagePaths, current_model_path, input_paths, run_features, run_ingest, run_score, run_train
from hourcast.sources import new_run_dir, read_feature_store, read_table
from hourcast.sources.workspace import checkpointed


def run_reconciliation(spark: SparkSession, paths: StagePaths, cfg: DemandConfig = DEFAULT) -> DataFrame:
    """The stored predictions of a run, reconciled with forecasts of a second model for whole boroughs.

    Both models' error variances come from the rows before the cutoff, which is what is known when forecasting.
    """
    zone_hours = read_feature_store(spark, paths.features)
    zone_train, _ = feat.split_by_time(zone_hours, cfg.cutoff)
    zone_model = mdl.load_model(current_model_path(spark, paths))
    zone_errors = rec.error_variances(mdl.score(zone_model, zone_train), "location_id", "error_variance")

    borough_hours = checkpointed(feat.feature_rows(rec.borough_series(zone_hours)))
    borough_train, borough_test = feat.split_by_time(borough_hours, cfg.cutoff)
    borough_model = mdl.fit_model(borough_train, cfg)
    borough_errors = rec.error_variances(mdl.score(borough_model, borough_train), "borough", "borough_error_variance")
    boroughs = (mdl.score(borough_model, borough_test)
                .select("hour_start", "borough", F.col("prediction").alias("borough_prediction")))

    predictions = read_table(spark, paths.predictions, schemas.PREDICTIONS)
    return rec.reconcile(rec.with_variance(predictions, zone_errors, "location_id", "error_variance"),
                         rec.with_variance(boroughs, borough_errors, "borough", "borough_error_variance"))


def reconciled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts per zone and per borough from the cutoff on, adjusted so that they add up."""
    paths = StagePaths(new_run_dir(spark, "reconciled_forecasts"))
    run_ingest(spark, *input_paths(data_dir), paths)
    run_features(spark, paths)
    run_train(spark, paths)
    run_score(spark, paths)
    return run_reconciliation(spark, paths)
