"""The language of texts, word by word, with a linear-chain conditional random field.

Every word gets a weight for each language from its affixes, its character
trigrams and a lexicon of frequent words; learned transitions say how likely
the language is to change from one word to the next. Forward-backward over the
whole text turns both into a probability of each language at each word, so a
text that switches between languages is labelled word by word. A text's
language is the one with the largest mean probability over its words.

The lexicon counts all labelled texts. The field's weights are fitted to a
bounded sample of them (``FIT_TEXTS`` each language), read in one sequence so that the
training chains cross from one language to the next.

Defined results: a text that is null or has no letter is ``und`` with score 0;
repeated rows are each labelled; with no labelled text every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.words import ALPHANUMERIC, WordBlock, blocks, mix

UNDETERMINED = "und"
#: Labelled texts of each language that the field's weights are fitted to.
FIT_TEXTS = 120
FIT_STEPS = 40
CHAIN_WORDS = 64
#: Words whose texts are labelled together.
WORDS_HELD = 500_000
#: A word is in the lexicon if it makes up at least this share of the labelled words; so it has at most as many entries as the share's inverse.
LEXICON_SHARE = 1 / 20_000
_BUCKETS = 1 << 16
_KINDS = np.array([11, 23, 37, 41, 53], np.uint64) * np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Field:
    languages: list[str]
    weights: np.ndarray  # of each feature bucket for each language
    transitions: np.ndarray  # log weights, from row to column
    lexicon_words: np.ndarray  # sorted hashes
    lexicon: np.ndarray  # of each word, the log share of each language
    lexicon_weight: float


def _spelling(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets: one trigram for each byte, and four affixes for each word."""
    data = np.concatenate([block.data, np.zeros(2, np.uint8)]).astype(np.uint64)
    last, before = block.ends - 1, block.ends[block.ends - block.starts > 1] - 2
    pair = data[:-1] | data[1:] << np.uint64(8)
    pair[last] &= np.uint64(0xFF)  # nothing behind the word's end counts
    triple = pair[:-1] | data[2:] << np.uint64(16)
    triple[last] &= np.uint64(0xFF)
    triple[before] &= np.uint64(0xFFFF)
    trigram = (mix(triple + _KINDS[0]) % np.uint64(_BUCKETS)).astype(np.int32)
    affixes = [pair[block.starts], triple[block.starts], pair[np.maximum(block.ends - 2, block.starts)], triple[np.maximum(block.ends - 3, block.starts)]]
    return trigram, np.stack([(mix(a + k) % np.uint64(_BUCKETS)).astype(np.int32) for a, k in zip(affixes, _KINDS[1:])], 1)


def _in_lexicon(words: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places in ``hashes``, entries) of the words that the lexicon has."""
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    entry = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    at = np.flatnonzero(words[entry] == hashes)
    return at, entry[at]


def _emissions(block: WordBlock, field: Field) -> np.ndarray:
    """Log weights of each language for each word."""
    trigram, affixes = _spelling(block)
    total = np.zeros((len(trigram) + 1, len(field.languages)), np.float64)
    np.cumsum(field.weights[trigram], axis=0, out=total[1:], dtype=np.float64)
    out = total[block.ends] - total[block.starts]
    for column in affixes.T:
        out += field.weights[column]
    at, entry = _in_lexicon(field.lexicon_words, block.hashes())
    out[at] += field.lexicon_weight * field.lexicon[entry]
    return out


def forward_backward(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of chains of equal length (chain, word, language): the probability of each language at each word, and the expected number of each transition."""
    chains, words, kinds = scores.shape
    step = np.exp(transitions - transitions.max())
    weight = np.exp(scores - scores.max(2, keepdims=True))
    forward, backward = np.empty_like(weight), np.ones_like(weight)
    forward[:, 0] = weight[:, 0] / weight[:, 0].sum(1, keepdims=True)
    for t in range(1, words):
        now = forward[:, t - 1] @ step * weight[:, t]
        forward[:, t] = now / now.sum(1, keepdims=True)
    for t in range(words - 2, -1, -1):
        now = (backward[:, t + 1] * weight[:, t + 1]) @ step.T
        backward[:, t] = now / now.sum(1, keepdims=True)
    share = forward * backward
    share /= share.sum(2, keepdims=True)
    left, right = forward[:, :-1].reshape(-1, kinds), (backward * weight)[:, 1:].reshape(-1, kinds)
    between = 1 / np.einsum("ni,ij,nj->n", left, step, right) if len(left) else np.zeros(0)
    return share, step * np.einsum("n,ni,nj->ij", between, left, right)


def _posteriors(scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Mean language probabilities of each text; text i has the words ``starts[i]`` to ``starts[i + 1]``."""
    kinds, length = scores.shape[1], np.diff(starts)
    order = np.argsort(-length, kind="stable")
    first, length = starts[:-1][order], length[order]
    step = np.exp(transitions - transitions.max())
    weight = np.exp(scores - scores.max(1, keepdims=True)) if len(scores) else scores
    forward = np.empty_like(weight)
    active = np.searchsorted(-length, -np.arange(1, (length[0] if len(length) else 0) + 1), side="right")  # texts that have a t-th word
    now = None
    for t, n in enumerate(active):
        at = first[:n] + t
        now = weight[at] if now is None else now[:n] @ step * weight[at]
        now /= now.sum(1, keepdims=True)
        forward[at] = now
    total = np.zeros((len(length), kinds))
    back = np.ones((len(length), kinds))
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        share = forward[at] * back[:n]
        total[:n] += share / share.sum(1, keepdims=True)
        now = (back[:n] * weight[at]) @ step.T
        back[:n] = now / now.sum(1, keepdims=True)
    out = np.zeros_like(total)
    out[order] = total / np.maximum(length, 1)[:, None]
    return out


def _lexicon(labelled: DataFrame, languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Frequent words of all labelled texts, with the log share of each language smoothed by one count."""
    code = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            language = np.array([code[x] for x in b.column(1).to_pylist()], np.int64)
            for block in blocks(b.column(0), ALPHANUMERIC, 2 << 20):
                kind = language[block.first + block.row]
                for i in np.unique(kind):
                    word, n = np.unique(block.hashes()[kind == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(np.full(len(word), i)), pa.array(n)], ["word", "language", "n"])

    counts = labelled.mapInArrow(count, "word long, language long, n long")
    by_word = counts.groupBy("word").agg(*[F.sum(F.when(F.col("language") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(len(languages))]).checkpoint()
    each = [F.col(f"n{i}") for i in range(len(languages))]
    totals = np.array([x or 0 for x in by_word.agg(*[F.sum(x) for x in each]).first()], float)
    frequent = by_word.filter(sum(each[1:], each[0]) >= max(2.0, totals.sum() * LEXICON_SHARE)).toPandas().sort_values("word").to_numpy(np.int64).reshape(-1, 1 + len(languages))
    words = frequent[:, 0].view(np.uint64)
    order = np.argsort(words)
    share = (frequent[order, 1:] + 1.0) / (totals + 1.0)
    return words[order], np.log(share / share.sum(1, keepdims=True))


def fit(labelled: DataFrame, fit_texts: int = FIT_TEXTS) -> Field | None:
    """A field learned from texts and their languages (columns text, lang)."""
    labelled = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    chosen = _sample(labelled, fit_texts)
    languages = sorted(chosen.lang.unique())
    if not languages:
        return None
    words, lexicon = _lexicon(labelled, languages)
    kinds = len(languages)
    code = {name: i for i, name in enumerate(languages)}
    trigrams, counts, affixes, labels, hashes = [], [], [], [], []
    for block in blocks(pa.array(chosen.text.tolist(), pa.string()), ALPHANUMERIC):
        trigram, affix = _spelling(block)
        inside = np.concatenate([[0], np.cumsum(ALPHANUMERIC[block.data])])
        trigrams.append(trigram[ALPHANUMERIC[block.data]])
        counts.append(inside[block.ends] - inside[block.starts])
        affixes.append(affix)
        labels.append(np.array([code[x] for x in chosen.lang])[block.first + block.row])
        hashes.append(block.hashes())
    labels, affixes, trigrams = np.concatenate(labels), np.concatenate(affixes), np.concatenate(trigrams)
    n = len(labels) // CHAIN_WORDS * CHAIN_WORDS or len(labels)
    if not n:
        return None
    ends = np.cumsum(np.concatenate(counts))
    word_of = np.repeat(np.arange(len(labels)), np.concatenate(counts))
    at, entry = _in_lexicon(words, np.concatenate(hashes))
    known = np.zeros((len(labels), kinds))
    known[at] = lexicon[entry]
    truth = np.eye(kinds)[labels]
    weights, transitions, lexicon_weight = np.zeros((_BUCKETS, kinds)), np.zeros((kinds, kinds)), 1.0
    squares = [np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8), 1e-8]
    shape = (n // min(n, CHAIN_WORDS), min(n, CHAIN_WORDS), kinds)
    seen = truth[:n].reshape(shape)
    changes = np.einsum("cti,ctj->ij", seen[:, :-1], seen[:, 1:])
    for _ in range(FIT_STEPS):  # full-batch AdaGrad on the mean log-likelihood
        total = np.concatenate([np.zeros((1, kinds)), np.cumsum(weights[trigrams], axis=0)])
        scores = np.diff(total[np.concatenate([[0], ends])], axis=0) + weights[affixes].sum(1) + lexicon_weight * known
        share, expected = forward_backward(scores[:n].reshape(shape), transitions)
        error = np.zeros_like(truth)
        error[:n] = truth[:n] - share.reshape(-1, kinds)
        slope = np.stack([np.bincount(trigrams, error[word_of, k], _BUCKETS) + np.bincount(affixes.ravel(), np.repeat(error[:, k], affixes.shape[1]), _BUCKETS) for k in range(kinds)], 1)
        slopes = [slope / n - 1e-6 * weights, (changes - expected) / n - 1e-4 * transitions, (error * known).sum() / n]
        squares = [s + g * g for s, g in zip(squares, slopes)]
        weights += 0.2 * slopes[0] / np.sqrt(squares[0])
        transitions += 0.2 * slopes[1] / np.sqrt(squares[1])
        lexicon_weight = max(0.0, lexicon_weight + 0.1 * slopes[2] / np.sqrt(squares[2]))
    return Field(languages, weights.astype(np.float32), transitions, words, lexicon, float(lexicon_weight))


def _sample(labelled: DataFrame, fit_texts: int) -> pd.DataFrame:
    """Whole texts of each language, those with the smallest hashes, in the order of the hash."""
    hashed = labelled.withColumn("place", F.xxhash64("text"))
    names = [r.lang for r in labelled.select("lang").distinct().collect()]
    parts = [hashed.filter(F.col("lang") == name).select("place").distinct().orderBy("place").limit(fit_texts).collect() for name in names]
    last = [F.when(F.col("lang") == name, F.lit(part[-1].place)) for name, part in zip(names, parts)]
    if not last:
        return pd.DataFrame({"text": [], "lang": []})
    one_of_each = hashed.filter(F.col("place") <= F.coalesce(*last)).groupBy("place", "lang").agg(F.min("text").alias("text"))  # however many copies there are
    return one_of_each.toPandas().sort_values(["place", "lang"])


def predict(texts: pa.Array, field: Field | None) -> tuple[np.ndarray, np.ndarray]:
    """(language, mean probability) of each text."""
    names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    held, words = [], 0

    def label() -> None:
        """Labels the texts at hand together: a step along their chains then serves many."""
        first = held[0][0].first
        lengths = np.concatenate([np.bincount(block.row, minlength=block.rows) for block, _ in held])
        share = _posteriors(np.concatenate([x for _, x in held]), np.concatenate([[0], np.cumsum(lengths)]), field.transitions)
        letters = np.concatenate([np.diff(np.concatenate([[0], np.cumsum((block.data >= 97) & (block.data <= 122))])[block.offsets]) for block, _ in held])
        for i in np.flatnonzero(lengths):
            if letters[i] or any(map(str.isalpha, texts[first + int(i)].as_py())):
                best = share[i].argmax()
                names[first + i], scores[first + i] = field.languages[best], min(1.0, share[i][best])

    for block in blocks(texts, ALPHANUMERIC) if field else ():
        held.append((block, _emissions(block, field)))
        words += len(block.row)
        if words >= WORDS_HELD:
            label()
            held, words = [], 0
    if held:
        label()
    return names, scores


def identify(docs: DataFrame, field: Field | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names, scores = predict(b.column(1), shared.value)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(names, pa.string()), pa.array(scores)], ["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col))


def keep_determined(docs: DataFrame, field: Field | None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in some language. Without a field, those with a letter."""
    if field is None:
        return docs.filter(F.col(text_col).cast("string").rlike(r"\p{L}"))
    shared, at = docs.sparkSession.sparkContext.broadcast(field), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(predict(b.column(at), shared.value)[0] != UNDETERMINED))

    return docs.mapInArrow(run, docs.schema)
