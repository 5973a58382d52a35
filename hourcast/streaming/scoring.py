"""Score each zone-hour with the saved model as its trips arrive.

A micro-batch adds its trips to the counts per location and hour. An hour whose
count it changed is scored anew, and so are the location's next 24 rows, whose
lags and rolling mean look back at it. Features follow the same row rules as
the batch feature store, so once all trips have arrived, late ones included,
the latest score of every hour is the one the batch pipeline gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourcast.config import DEFAULT, DemandConfig
from hourcast.operators import features as feat
from hourcast.operators import model as mdl
from hourcast.operators.zones import require_unique_ids, zone_names
from hourcast.sources.workspace import checkpointed
from hourcast.streaming.batches import MERGE_EVERY, merge_batches, read_batch, read_batches, write_batch
from hourcast.streaming.feed import each_batch
from hourcast.streaming.hourly import current_hourly_demand, merge_counts, write_counts

LOOK_BACK_ROWS = 24
SERIES = ["hour_start", "location_id", "borough", "zone", "demand"]


def _latest(scores: DataFrame) -> DataFrame:
    """The last batch's row of every zone-hour."""
    columns = [c for c in scores.columns if c not in ("location_id", "hour_start")]
    latest = scores.groupBy("location_id", "hour_start").agg(F.max_by(F.struct(*columns), "batch_id").alias("row"))
    return latest.select("location_id", "hour_start", "row.*").select(*scores.columns)


def _scorer(zones: DataFrame, model_path: str, out_path: str, cfg: DemandConfig, merge_every: int):
    model = mdl.load_model(model_path)
    names = zone_names(zones)
    if require_unique_ids(zones).rows <= cfg.max_broadcast_rows:
        names = F.broadcast(names)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_counts(batch, batch_id, out_path, cfg)
        touched = read_batch(spark, f"{out_path}/counts", batch_id).select("location_id", "hour_start", F.lit(True).alias("touched"))
        series = (current_hourly_demand(spark, out_path, batch_id)
                  .join(touched.select("location_id").distinct(), "location_id", "left_semi")
                  .join(touched, ["location_id", "hour_start"], "left")
                  .join(names, "location_id", "left").select(*SERIES, "touched"))
        hours = Window.partitionBy("location_id").orderBy("hour_start")
        touched_in = lambda first, last: F.coalesce(F.max("touched").over(hours.rowsBetween(first, last)), F.lit(False))
        series = series.withColumns({"changed": touched_in(-LOOK_BACK_ROWS, 0), "near": touched_in(-LOOK_BACK_ROWS, LOOK_BACK_ROWS)})
        series = checkpointed(series.filter("near").drop("touched", "near"))  # the changed rows and those they look back at
        rows = feat.drop_incomplete(feat.demand_features(series, keep=("changed",)))
        write_batch(mdl.score(model, rows.filter("changed").drop("changed")), f"{out_path}/predictions", batch_id)
        merge_counts(spark, out_path, merge_every)
        merge_batches(spark, f"{out_path}/predictions", _latest, merge_every)
    return run


def start_scoring(stream: DataFrame, zones: DataFrame, model_path: str, out_path: str, checkpoint: str,
                  cfg: DemandConfig = DEFAULT, available_now: bool = True, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Scores hours as their trips arrive, and merges stored counts and scores after every ``merge_every`` batches."""
    return each_batch(stream, _scorer(zones, model_path, out_path, cfg, merge_every), checkpoint, available_now)


def scored_hours(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest prediction of every zone-hour."""
    return _latest(read_batches(spark, f"{out_path}/predictions")).drop("batch_id")
