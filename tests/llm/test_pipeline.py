"""All stages of the corpus pipeline in a row, on small made-up documents with odd rows among them."""

import os
import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_does_its_part(spark, scratch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    r = random.Random(5)
    words = {"aa": ["wort", "haus", "strasse", "licht", "zeit"], "bb": ["mot", "maison", "rue", "jour", "temps"]}
    texts = [(lang, " ".join(r.choice(words[lang]) + r.choice("abcdefgh") for _ in range(40))) for lang in ("aa", "bb") * 15]
    passage = " ".join(f"question{i}" for i in range(12))
    rows = [(i, text, lang, None, len(text)) for i, (lang, text) in enumerate(texts)]
    rows += [(100, texts[0][1], "aa", "copy", 1), (101, f"{texts[1][1]} {passage} end", "bb", None, None), (102, f"{texts[2][1]} ann@corp.example.com", None, "x", 3),
             (103, None, None, None, None), (104, "", "aa", "x", 0), (105, "... 42", None, None, 6)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, after = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        after[name] = {x.doc_id: getattr(x, "text", None) for x in docs.collect()}
        assert name == "packing" or docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    everything = {row[0] for row in rows}
    assert after["language"].keys() == everything - {103, 104, 105}
    assert after["near_duplicates"].keys() == after["language"].keys() - {100}
    assert "question" not in after["benchmark_passages"][101] and after["benchmark_passages"][3] == texts[3][1]
    assert "ann@" not in after["personal_data"][102] and after["personal_data"][3] == texts[3][1]
    assert after["packing"].keys() == after["near_duplicates"].keys()


def test_documents_without_languages_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None, None, 9), (2, "!", None, None, 1)], DOCS)
    assert [x.doc_id for x in corpus_pipeline.keep_identified(spark, docs, "").collect()] == [1]
    assert corpus_pipeline.keep_identified(spark, docs.limit(0), "").count() == 0
