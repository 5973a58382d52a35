"""Hourly demand per pickup location, maintained continuously from the feed.

Each micro-batch writes how many trips it brought for each location and hour
into its own folder, replacing that folder if the batch is replayed after a
failure. The current table is their sum. So a record counts however late it
arrives, and the stream keeps no state. Stored batches are merged from time to
time, so that reading the table doesn't take longer with every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourcast.config import DEFAULT, DemandConfig
from hourcast.operators.cleaning import clean_trips
from hourcast.operators.demand import hourly_counts
from hourcast.streaming.batches import MERGE_EVERY, merge_batches, read_batches, write_batch
from hourcast.streaming.feed import each_batch


def write_counts(batch: DataFrame, batch_id: int, out_path: str, cfg: DemandConfig = DEFAULT) -> None:
    """Stores the batch's clean trips per location and hour."""
    counts = hourly_counts(clean_trips(batch, cfg.year)).select("location_id", "hour_start", "demand")
    write_batch(counts, f"{out_path}/counts", batch_id)


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("location_id", "hour_start").agg(F.sum("demand").alias("demand"), F.max("batch_id").alias("batch_id"))


def merge_counts(spark: SparkSession, out_path: str, at_least: int = 1) -> bool:
    """Merges the stored counts if ``at_least`` so many batches are new; the demand of every hour stays the same."""
    return merge_batches(spark, f"{out_path}/counts", _summed, at_least)


def start_hourly_demand(stream: DataFrame, out_path: str, checkpoint: str,
                        cfg: DemandConfig = DEFAULT, available_now: bool = True, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Counts trips as they arrive, and merges the stored counts after every ``merge_every`` batches."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_counts(batch, batch_id, out_path, cfg)
        merge_counts(batch.sparkSession, out_path, merge_every)
    return each_batch(stream, write, checkpoint, available_now)


def current_hourly_demand(spark: SparkSession, out_path: str, last_batch: int | None = None) -> DataFrame:
    """The count of every zone-hour over all batches, or those up to ``last_batch``."""
    return _summed(read_batches(spark, f"{out_path}/counts", last_batch)).select("hour_start", "location_id", "demand")
