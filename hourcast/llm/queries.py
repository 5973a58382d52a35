"""The training-data operators applied to whole tables, each as a function of (spark, data_dir).

Folds are stated by the CRC-32 of a document's id, so a document is always on
the same side. Results carry ids, scores and digests; texts, spans and files
come from the operators themselves.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import decontamination, language_model, languages, near_duplicates, nearest, packing, personal_data, quality, web_archive
from hourcast.sources.workspace import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside fold 0 of 5."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scores = quality.score_quality(docs, _table(spark, data_dir, "labels").filter(fold(5) != 0))
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= quality.PREDICT_FROM).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest.top_k(vectors, vectors.filter("vec_id % 50 = 0"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back."""
    path = new_run_dir(spark, "archive")
    web_archive.write_archive(_table(spark, data_dir, "pages"), path)
    return web_archive.read_archive(spark, path, with_payload=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under models of the documents outside fold 2 of 7."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scores = language_model.score_texts(docs, docs.filter(fold(7) != 2))
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), *[c for c in scores.columns if c != "doc_id"])


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from documents outside fold 0 of 5."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = languages.identify(docs, languages.fit(docs.filter(fold(5) != 0)))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    found = decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_personal_data(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced, by a new key unless one is given. Whoever has the key can tie surrogates to guesses."""
    return personal_data.replace_personal_data(_table(spark, data_dir, "documents"), key or secrets.token_hex(), count_col="n_replaced")
