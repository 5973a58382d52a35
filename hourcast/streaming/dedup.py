"""Pass each trip record on once, dropping re-sent copies.

A re-sent copy equals its original, ``received_ts`` included. Each micro-batch
is therefore compared with what earlier batches passed on for the same received
dates, however late or out of order its files land. No state is kept beside the
table itself, and a replayed batch replaces its own output.

Ids are compared in a merge join, so they never pass through the driver, and the
rows of a date are gathered before they are written, so that a batch adds few
files for the next ones to list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from hourcast import schemas
from hourcast.operators.quality import first_copies
from hourcast.sources.files import is_missing_path
from hourcast.streaming.feed import each_batch


_TABLE = StructType([*schemas.TRIPS.fields, StructField("batch_id", LongType()), StructField("received_date", DateType())])


def passed_trips(spark: SparkSession, table_path: str, before_batch: int | None = None,
                 dates: list | None = None) -> DataFrame:
    """The trips passed on so far; optionally only by earlier batches and for some received dates."""
    rows = spark.read.schema(_TABLE).parquet(table_path)  # a batch without rows has no files to tell the columns
    if before_batch is not None:
        rows = rows.filter(F.col("batch_id") < before_batch)
    if dates is not None:
        rows = rows.filter(F.col("received_date").isin(dates))
    return rows.select(*schemas.column_names(schemas.TRIPS))


def not_passed(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """The rows of ``new`` whose trip is not among ``earlier``."""
    return new.join(earlier.select("trip_id").hint("merge"), "trip_id", "left_anti").select(*new.columns)


def _writer(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        new = first_copies(batch, "trip_id").withColumn("received_date", F.to_date("received_ts"))
        dates = [r[0] for r in batch.select(F.to_date("received_ts")).distinct().collect()]
        try:
            earlier = passed_trips(batch.sparkSession, table_path, batch_id, dates)
        except Exception as exc:
            if not is_missing_path(exc):
                raise
        else:
            new = not_passed(new, earlier)
        new.hint("rebalance", "received_date").write.mode("overwrite").partitionBy("received_date").parquet(f"{table_path}/batch_id={batch_id}")
    return write


def start_dedup(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Writes first copies to a Parquet table, read with :func:`passed_trips`."""
    return each_batch(stream, _writer(table_path), checkpoint, available_now)
