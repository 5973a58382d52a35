"""Writers that replace their target.

Writes go through Spark's file commit protocol: task output is staged and
only becomes visible when the whole job commits, so a job stopped part-way
leaves no readable partial table, and a rerun replaces everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hourcast import schemas

PREDICTION_COLUMNS = schemas.column_names(schemas.PREDICTIONS)


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_feature_store(df: DataFrame, path: str) -> None:
    """Replace the whole store, one ``location_id=...`` folder per location.

    Each location's rows are brought to one task and sorted by hour, so each
    folder gets one file whose row groups are ordered in time (time filters
    skip row groups). A location's rows are bounded by its hours, not its
    trips, so this stays small for the busiest zone.
    """
    (df.repartition("location_id")
       .sortWithinPartitions("location_id", "hour_start")
       .write.mode("overwrite")
       .partitionBy("location_id")
       .parquet(path))


def write_predictions(df: DataFrame, path: str) -> None:
    """Replace the predictions table; keeps its six columns."""
    df.select(*PREDICTION_COLUMNS).write.mode("overwrite").parquet(path)
