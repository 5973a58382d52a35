"""Clean trips with zone names appended to the clean table as records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hourcast.config import DEFAULT, DemandConfig
from hourcast.operators.cleaning import clean_trips
from hourcast.operators.zones import require_unique_ids, with_zones


def clean_named(stream: DataFrame, zones: DataFrame, cfg: DemandConfig = DEFAULT) -> DataFrame:
    """The batch cleaning rules and zone join applied to a stream (stateless)."""
    stats = require_unique_ids(zones)
    return with_zones(clean_trips(stream, cfg.year), zones, cfg.max_broadcast_rows, stats)


def start_clean_ingest(stream: DataFrame, zones: DataFrame, table_path: str, checkpoint: str,
                       cfg: DemandConfig = DEFAULT, available_now: bool = True) -> StreamingQuery:
    """Appends each new clean record once to the Parquet table at ``table_path``.

    The file sink records every committed batch in the table's own log, and
    the checkpoint records the feed files consumed, so a restarted query
    neither skips nor repeats records. Read the table with
    ``spark.read.parquet(table_path)``, which honours that log.
    """
    writer = (clean_named(stream, zones, cfg).writeStream.format("parquet")
              .option("path", table_path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
