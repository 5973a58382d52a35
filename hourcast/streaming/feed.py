"""The trip feed as a stream of files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hourcast import schemas


def trip_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip records from Parquet files arriving in ``folder``, typed as declared.

    Files may sit in subfolders (for example one folder per delivery).
    """
    reader = spark.readStream.schema(schemas.TRIPS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def each_batch(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True) -> StreamingQuery:
    """Starts a query that hands every micro-batch and its id to ``write``, which must replace what it wrote for that id before."""
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(query) -> None:
    """Waits for a query started with an ``availableNow`` trigger and surfaces its error."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
