"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, data_dir) and returns a table with the columns
of ``documents``; the last returns the packed pieces. ``run`` stores every
stage's result and hands it to the next.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import decontamination, languages, near_duplicates, packing, personal_data
from hourcast.llm.queries import fold
from hourcast.llm.storage import stored


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in no language: null ones and those without letters."""
    return languages.keep_determined(docs, languages.fit(docs.filter(fold(5) != 0)))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes passages of benchmark items from the documents' texts."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _recounted(decontamination.remove_passages(docs, benchmark))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts surrogates in the place of personal data.

    The key comes from the setting ``spark.hourcast.surrogateKey``. Without it, each run has a key of its own that is not kept.
    """
    return _recounted(personal_data.replace_personal_data(docs, spark.conf.get("spark.hourcast.surrogateKey", None) or secrets.token_hex()))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places every document's tokens in training sequences."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_copy),
    ("benchmark_passages", cut_benchmark_passages),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
