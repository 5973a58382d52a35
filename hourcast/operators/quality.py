"""Data-quality views of the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from hourcast.functions.rules import in_year

SCHEMA_ROWS = StructType([StructField("ordinal", IntegerType(), False),
                          StructField("column_name", StringType(), False),
                          StructField("data_type", StringType(), False)])


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: position from 1, name and Spark's type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, SCHEMA_ROWS)


def duplicate_records(trips: DataFrame, key: str = "trip_id") -> DataFrame:
    """Ids carried by more than one record, with the number of copies."""
    return (trips.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def late_arrivals(trips: DataFrame, year: int, late_after_hours: float = 1.0) -> DataFrame:
    """Per pickup month of ``year``: records, records received over an hour after drop-off, longest delay."""
    delay_h = F.timestamp_diff("MICROSECOND", F.col("dropoff_ts"), F.col("received_ts")) / F.lit(3.6e9)
    return (trips.filter(in_year("pickup_ts", year))
            .groupBy(F.month("pickup_ts").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum((delay_h > late_after_hours).cast("long")).alias("late_trips"),
                 F.max(delay_h).alias("max_delay_hours")))


def first_copies(df: DataFrame, key: str) -> DataFrame:
    """One row of each ``key``.

    Rows are dealt by key before they are grouped: grouping first would sort
    all the rows that a task read, and copies are too rare to shrink them.
    """
    return df.repartition(key).dropDuplicates([key])
