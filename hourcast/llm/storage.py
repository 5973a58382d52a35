"""Intermediate tables of the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.sources.workspace import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written beneath the session's checkpoint folder and read back, so that later steps don't compute it again."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_row_per_id(df: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``df`` with one row of each id. ``ids`` holds its ids, one for each row; only rows of repeated ids are grouped."""
    repeated = ids.filter(F.col(id_col).isNotNull()).groupBy(id_col).count().filter("count > 1").select(id_col)
    if repeated.isEmpty():
        return df
    once = df.join(repeated, id_col, "left_semi").select(df.columns).dropDuplicates([id_col])
    return df.join(repeated, id_col, "left_anti").select(df.columns).unionByName(once)
