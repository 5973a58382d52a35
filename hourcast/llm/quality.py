"""A quality classifier over random-indexing word vectors.

Every word (and every run of punctuation) has a sparse random signature. Its
vector is that signature plus the signatures of all its neighbours in the whole
corpus, so words used alike point the same way; no labels are needed. A text
is pooled into the mean and spread of its words' vectors. A two-layer network
in numpy, fitted to a bounded sample of labelled texts, turns that into a
probability, and a temperature chosen on texts set aside makes it honest.

Words share ``BUCKETS`` vectors by hash, so the table's size doesn't depend on
the corpus. Defined results: null, empty and blank texts pool to zeros and are
scored like any other; repeated rows are each scored; without labels, or with
labels of one kind only, every text scores the share of label 1 (0.5 if none).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.words import ALPHANUMERIC, NOT_SPACE, blocks, mix

BUCKETS = 1 << 13
DIMENSIONS = 64
SIGNATURE = 2  # entries of a signature that aren't zero
#: Labelled texts that the network is fitted to.
FIT_TEXTS = 20_000
HIDDEN = 32
EPOCHS = 60
PREDICT_FROM = 0.3

_KINDS = NOT_SPACE.astype(np.uint8) + ~(ALPHANUMERIC | ~NOT_SPACE)  # 1: letters and digits, 2: punctuation


def signatures() -> tuple[np.ndarray, np.ndarray]:
    """(dimensions, signs) of each bucket's random signature."""
    h = mix(np.arange(1, BUCKETS * SIGNATURE + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).reshape(BUCKETS, SIGNATURE)
    return (h % np.uint64(DIMENSIONS)).astype(np.int64), np.where(h >> np.uint64(40) & np.uint64(1), 1.0, -1.0)


def _buckets(block) -> np.ndarray:
    return (block.hashes() % np.uint64(BUCKETS)).astype(np.int64)


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """A unit vector for each bucket of words, from all texts. Tasks add up their shares of one fixed-size table."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dims, signs = signatures()
        total = np.zeros(BUCKETS * DIMENSIONS)
        for b in batches:
            for block in blocks(b.column(0), _KINDS, 4 << 20):
                word = _buckets(block)
                beside = block.row[1:] == block.row[:-1]
                left, right = word[:-1][beside], word[1:][beside]
                for to, of in ((left, right), (right, left)):
                    for i in range(SIGNATURE):
                        total += np.bincount(to * DIMENSIONS + dims[of, i], signs[of, i], len(total))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    tables = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "total binary").rdd.map(lambda r: np.frombuffer(r.total))
    total = (np.zeros(BUCKETS * DIMENSIONS) if tables.getNumPartitions() == 0 else tables.treeReduce(np.add, 3)).reshape(BUCKETS, DIMENSIONS)
    seen = np.abs(total).sum(1) > 0
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    vectors = unit(total)
    vectors -= seen[:, None] * vectors[seen].mean(0) if seen.any() else 0  # what all words have in common says nothing
    own = np.zeros_like(vectors)
    dims, signs = signatures()
    np.add.at(own, (np.arange(BUCKETS)[:, None], dims), signs)
    return unit(unit(vectors) + unit(own)).astype(np.float32)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's word vectors."""
    out = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
    for block in blocks(texts, _KINDS):
        of_word = vectors[_buckets(block)]
        starts = np.flatnonzero(np.diff(block.row, prepend=-1))
        if len(starts):
            n = np.diff(np.append(starts, len(block.row)))[:, None]
            mean, square = (np.add.reduceat(x, starts, axis=0, dtype=np.float64) / n for x in (of_word, of_word * of_word))
            out[block.first + block.row[starts]] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0))])
    return out


@dataclass
class Network:
    """Two layers over standardised inputs; the temperature divides the log-odds."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def odds(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.odds(x).astype(np.float64) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, seed: int = 7) -> Network:
    """Adam on the log-loss of four fifths of the rows; the temperature has the least log-loss on the rest."""
    rng = np.random.default_rng(seed)
    centre, scale = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(2 * DIMENSIONS), np.ones(2 * DIMENSIONS))
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.5
    layers = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array(np.log(share / (1 - share)))]
    net = Network(centre, scale, layers, 1.0)
    order = rng.permutation(len(x))
    aside, own = order[:len(x) // 5], order[len(x) // 5:]
    if len(np.unique(y[own])) < 2:
        return net
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    layers[2] = rng.normal(0, HIDDEN ** -0.5, HIDDEN)
    inputs, step = (x - centre) / scale, 0
    for _ in range(max(EPOCHS, min(600, 60_000 // len(own)))):
        for at in np.array_split(rng.permutation(own), max(1, len(own) // 256)):
            hidden = np.maximum(inputs[at] @ layers[0] + layers[1], 0)
            error = (1 / (1 + np.exp(-(hidden @ layers[2] + layers[3]))) - y[at]) / len(at)
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = [inputs[at].T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * layers[2], error.sum()]
            step += 1
            for i, g in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                layers[i] = layers[i] - 2e-3 * first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    net.layers = layers
    if len(aside):
        odds, sign = net.odds(x[aside]), 2 * y[aside] - 1
        grid = np.exp(np.linspace(-1, 3, 81))
        net.temperature = float(grid[np.argmin([np.logaddexp(0, -sign * odds / t).mean() for t in grid])])
    return net


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", fit_texts: int = FIT_TEXTS) -> DataFrame:
    """(id, score: the probability of label 1) of every text, learned from ``labels`` (id, label 0 or 1).

    Where more texts are labelled than ``fit_texts``, those with the smallest hashes are used.
    """
    sc, kind = docs.sparkSession.sparkContext, docs.schema[id_col].dataType.simpleString()
    vectors = sc.broadcast(word_vectors(docs, text_col))

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array([x.tobytes() for x in pool(b.column(2), vectors.value)], pa.binary())], ["id", "label", "pooled"])

    chosen = (labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label"))
              .distinct().orderBy(F.xxhash64(id_col), "label").limit(fit_texts))
    rows = (docs.select(id_col, F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), id_col)  # at most fit_texts short rows
            .select(F.col(id_col).alias("id"), "label", "text").mapInArrow(pooled, f"id {kind}, label int, pooled binary")
            .groupBy("id", "label").agg(F.min("pooled").alias("pooled"))  # one row, however often an id is repeated
            .toPandas().sort_values(["label", "pooled"]))
    x = np.frombuffer(b"".join(rows.pooled), np.float32).reshape(-1, 2 * DIMENSIONS)
    network = sc.broadcast(fit_network(x, rows.label.to_numpy(float)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(network.value.probability(pool(b.column(1), vectors.value)))], ["id", "score"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id_col))
