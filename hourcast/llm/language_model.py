"""Log-probabilities of texts under a log-bilinear language model.

Every word above ``OWN_SHARE`` of the corpus has a vector of its own; the other
words share one for each ending. The vectors of the two words before are mapped
and added, and the inner product with a word's vector says how much likelier
than usual it is in that place. To normalise this for every token, words are
dealt to classes, first by ending: a word's probability is that of its class
times its own within the class, and both follow from the words before. Words
without a vector have, besides, their share of those with their ending.

The model is trained in numpy with noise-contrastive estimation, which needs no
normaliser. All training texts count, and the model trains on each of their
tokens. Tasks train on their own texts from the same start, and their weights
are averaged after each pass over a part of the corpus.

An add-one unigram model over the same counts is the base to compare with.
Word counts are looked up in two ways: those of words above ``FREQUENT_SHARE``
are sent to all tasks (there can't be more of them than its inverse), the
others are joined.

Tokens are words with A-Z lower-cased, and one end after each text. Words are
told apart by 64-bit hashes. Defined results: a null or blank text is its end
alone; repeated rows are each scored; without training texts every token has
the same chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.storage import stored
from hourcast.llm.words import NOT_SPACE, blocks, hash_word, mix

#: Words above this share of all tokens have vectors of their own, if they occur ``LEAST_SEEN`` times.
OWN_SHARE = 1 / 200_000
LEAST_SEEN = 8
FREQUENT_SHARE = 1 / 500_000
CLASSES = 256
OWN_CLASS = 128  # of them for single frequent words
DIMENSIONS = 32
#: Parts of the corpus; weights are averaged after each.
PASSES = 3
BATCH = 4096
NOISE = 64
NOISE_WITHIN = 4
RATE = 0.1
#: On a smaller corpus, tokens are trained on repeatedly, up to ``MOST_REPEATS`` times.
LEAST_DRAWS = 1_500_000
MOST_REPEATS = 10
END = np.uint64(hash_word("\n"))  # no word holds white space


def _tokens(texts: pa.Array, block_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (first text, texts, token hashes, their last two bytes, their text), ends included."""
    for b in blocks(texts, NOT_SPACE, block_bytes):
        at = np.searchsorted(b.row, np.arange(b.rows), side="right")
        last = b.data[b.ends - 1].astype(np.int64) | np.where(b.ends - b.starts > 1, b.data[b.ends - 2].astype(np.int64) << 8, 0)
        yield b.first, b.rows, np.insert(b.hashes(), at, END), np.insert(last, at, 0), np.insert(b.row, at, np.arange(b.rows))


@dataclass
class Vocabulary:
    """Units are words with a vector of their own, and all other words of an ending. Those of class c are ``starts[c]`` to ``starts[c + 1]``."""

    own: np.ndarray  # sorted hashes of words that are units
    own_unit: np.ndarray
    ending_unit: np.ndarray  # by the last two bytes
    frequent: np.ndarray  # sorted hashes of words whose counts are at hand
    counts: np.ndarray
    tokens: int
    words: int
    unit_tokens: np.ndarray
    unit_words: np.ndarray  # 0 for a word's own unit
    starts: np.ndarray

    def units(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        out = self.ending_unit[endings]
        if len(self.own):
            at = np.minimum(np.searchsorted(self.own, hashes), len(self.own) - 1)
            out = np.where(self.own[at] == hashes, self.own_unit[at], out)
        return out

    @property
    def end(self) -> int:
        return int(self.units(np.array([END]), np.array([0]))[0])


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, n) of every token of the column ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for _, _, hashes, endings, _ in _tokens(b.column(0), 8 << 20):
                word, at, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(endings[at].astype(np.int32)), pa.array(n)], ["word", "ending", "n"])

    return (texts.select("text").mapInArrow(run, "word long, ending int, n long")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


def _numpy(df: DataFrame) -> list[np.ndarray]:
    table = df.toArrow()
    return [c.to_numpy() for c in table.columns]


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = max(LEAST_SEEN, tokens * OWN_SHARE)
    frequent, frequent_ending, known = _numpy(counts.filter(F.col("n") >= max(1.0, tokens * FREQUENT_SHARE)).select("word", "ending", "n"))
    frequent = frequent.view(np.uint64)
    by = np.argsort(frequent)
    frequent, frequent_ending, known = frequent[by], frequent_ending[by], known[by]
    is_own = known >= least
    own, own_ending = frequent[is_own], frequent_ending[is_own]
    endings, n, kinds = _numpy(counts.filter(F.col("n") < least).groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")))  # at most 65,536
    # Units: own words, endings that are frequent enough, and one for all other words.
    large = n >= least
    unit_tokens = np.concatenate([known[is_own], n[large], [n[~large].sum()]])
    unit_words = np.concatenate([np.zeros(len(own), np.int64), kinds[large], [kinds[~large].sum()]])
    unit_ending = np.concatenate([own_ending, endings[large], [0]]).astype(np.int64)
    ending_unit = np.full(65536, len(unit_tokens) - 1)
    ending_unit[endings[large]] = len(own) + np.arange(large.sum())
    # The most frequent are classes of their own, the others are dealt evenly in the order of their endings.
    order = np.lexsort((np.arange(len(unit_tokens)), -unit_tokens))
    single, rest = order[:OWN_CLASS], order[OWN_CLASS:]
    rest = rest[np.argsort((unit_ending[rest] & 255) << 8 | unit_ending[rest] >> 8, kind="stable")]
    sizes = [1] * len(single) + [len(x) for x in np.array_split(rest, min(len(rest), CLASSES - OWN_CLASS) or 1) if len(x)]
    order = np.concatenate([single, rest])
    place = np.argsort(order)
    return Vocabulary(own, place[:len(own)], place[ending_unit], frequent, known, tokens, words, unit_tokens[order], unit_words[order], np.cumsum([0, *sizes]))


def _contexts(units: np.ndarray, row: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The units one and two before each token; before a text stand ends."""
    back = []
    for k in (1, 2):
        before = np.full(len(units), end)
        before[k:] = np.where(row[k:] == row[:-k], units[:-k], end)
        back.append(before)
    return back[0], back[1]


# --- the log-bilinear model -----------------------------------------------

class Shares:
    """How often units and classes occur, whatever stands before them."""

    def __init__(self, unit_tokens: np.ndarray, starts: np.ndarray):
        self.starts, self.sizes = starts, np.diff(starts)
        self.unit_class = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.up_to = np.concatenate([[0], np.cumsum(unit_tokens + 1.0)])
        in_class = np.diff(self.up_to[starts])
        self.of_class = np.log(in_class / self.up_to[-1]).astype(np.float32)
        self.within = np.log((unit_tokens + 1) / in_class[self.unit_class]).astype(np.float32)

    def draw_classes(self, rng: np.random.Generator, n: int) -> np.ndarray:
        return self.unit_class[self._at(rng.random(n) * self.up_to[-1])]

    def draw_within(self, rng: np.random.Generator, classes: np.ndarray, n: int) -> np.ndarray:
        """``n`` units of each class given."""
        low, high = self.up_to[self.starts[classes]], self.up_to[self.starts[classes + 1]]
        drawn = self._at(low[:, None] + rng.random((len(classes), n)) * (high - low)[:, None])
        return np.clip(drawn, self.starts[classes][:, None], self.starts[classes + 1][:, None] - 1)

    def _at(self, drawn: np.ndarray) -> np.ndarray:
        return np.minimum(np.searchsorted(self.up_to, drawn, side="right") - 1, len(self.unit_class) - 1)


def new_weights(units: int, classes: int, seed: int = 3) -> list[np.ndarray]:
    """Unit vectors, class vectors, and one matrix for each of the two places before."""
    rng = np.random.default_rng(seed)
    maps = rng.normal(0, 0.1, (2, DIMENSIONS, DIMENSIONS)) + 0.5 * np.eye(DIMENSIONS)
    return [x.astype(np.float32) for x in (rng.normal(0, 0.1, (units, DIMENSIONS)), rng.normal(0, 0.1, (classes, DIMENSIONS)), *maps)]


def _step(table: np.ndarray, squares: np.ndarray, rows: np.ndarray, slopes: np.ndarray, rate: float) -> None:
    """An AdaGrad step on some rows, each named as often as it has slopes."""
    named = np.flatnonzero(np.bincount(rows, minlength=len(table)))
    place = np.empty(len(table), np.int64)
    place[named] = np.arange(0, named.size * DIMENSIONS, DIMENSIONS)
    slope = np.zeros((len(named), DIMENSIONS), np.float32)
    np.add.at(slope.reshape(-1), (place[rows][:, None] + np.arange(DIMENSIONS)).ravel(), slopes.ravel())  # several times faster than by rows
    squares[named] += slope * slope
    table[named] += rate * slope / np.sqrt(squares[named])


class Trainer:
    """Noise-contrastive estimation: tell each token's class from ``NOISE`` drawn by their shares, and its unit from ``NOISE_WITHIN`` of the class."""

    def __init__(self, weights: list[np.ndarray], shares: Shares, rate: float = RATE, seed: int = 0):
        self.weights, self.shares, self.rate, self.rng = [w.copy() for w in weights], shares, rate, np.random.default_rng(seed)
        self.squares = [np.ones_like(w) for w in weights]
        self.drawn = 0

    def learn(self, two: np.ndarray, one: np.ndarray, now: np.ndarray) -> None:
        """Trains once on each token, in random order."""
        order = self.rng.permutation(len(now))
        for part in np.array_split(order, -(-len(order) // BATCH)):
            self._batch(two[part], one[part], now[part])
        self.drawn += len(now)

    def _batch(self, two: np.ndarray, one: np.ndarray, now: np.ndarray) -> None:
        units, classes, first, second = self.weights
        before, before_that = units[one], units[two]
        context = before @ first + before_that @ second
        context[:, -1] += 1  # so that a vector's last number is a bias
        # Noise is drawn by the shares that scores are relative to, so these cancel out.
        true_class, noise = self.shares.unit_class[now], self.shares.draw_classes(self.rng, NOISE)
        true = 1 / (1 + np.exp((context * classes[true_class]).sum(1) - np.float32(np.log(NOISE))))
        false = -1 / (1 + np.exp(np.float32(np.log(NOISE)) - context @ classes[noise].T))
        to_context = true[:, None] * classes[true_class] + false @ classes[noise]
        class_rows, class_slopes = np.concatenate([true_class, noise]), np.concatenate([true[:, None] * context, false.T @ context])

        several = np.flatnonzero(self.shares.sizes[true_class] > 1)
        near = context[several]
        candidates = np.concatenate([now[several][:, None], self.shares.draw_within(self.rng, true_class[several], NOISE_WITHIN)], axis=1)
        vectors = units[candidates]
        error = -1 / (1 + np.exp(np.float32(np.log(NOISE_WITHIN)) - np.matmul(vectors, near[:, :, None])[:, :, 0]))
        error[:, 0] += 1
        to_context[several] += np.matmul(error[:, None, :], vectors)[:, 0]

        rows = np.concatenate([one, two, candidates.ravel()])
        slopes = np.concatenate([to_context @ first.T, to_context @ second.T, (error[:, :, None] * near[:, None, :]).reshape(-1, DIMENSIONS)])
        _step(units, self.squares[0], rows, slopes, self.rate)
        _step(classes, self.squares[1], class_rows, class_slopes, self.rate)
        for k, x in ((2, before), (3, before_that)):
            slope = x.T @ to_context
            self.squares[k] += slope * slope
            self.weights[k] += self.rate * slope / np.sqrt(self.squares[k])


class Model:
    """Normalised probabilities of units."""

    def __init__(self, weights: list[np.ndarray], shares: Shares):
        self.units, self.classes, first, second = weights
        self.shares, self.near, self.far = shares, self.units @ first, self.units @ second
        self.near[:, -1] += 1

    def log_chances(self, two: np.ndarray, one: np.ndarray, now: np.ndarray) -> np.ndarray:
        """log P(now | one, two before) of each token."""
        context, true_class, out = self.near[one] + self.far[two], self.shares.unit_class[now], np.empty(len(now))
        for at in range(0, len(now), BATCH):
            part = slice(at, at + BATCH)
            out[part] = _log_softmax_at(context[part] @ self.classes.T + self.shares.of_class, true_class[part])
        order = np.argsort(true_class.astype(np.uint16), kind="stable")
        ends = np.searchsorted(true_class[order], np.arange(len(self.shares.sizes) + 1))
        for c in np.flatnonzero((self.shares.sizes > 1) & (np.diff(ends) > 0)):
            low, high = self.shares.starts[c:c + 2]
            for at in range(ends[c], ends[c + 1], BATCH):
                part = order[at:min(at + BATCH, ends[c + 1])]
                out[part] += _log_softmax_at(context[part] @ self.units[low:high].T + self.shares.within[low:high], now[part] - low)
        return out


def _log_softmax_at(scores: np.ndarray, at: np.ndarray) -> np.ndarray:
    scores -= scores.max(1, keepdims=True)
    true = scores[np.arange(len(at)), at]
    return true - np.log(np.exp(scores, out=scores).sum(1))


def fit(texts: DataFrame, shared, tokens: int) -> list[np.ndarray]:
    """Weights trained on every token of the column ``text``. ``shared``: the broadcast vocabulary."""
    sc, vocabulary = texts.sparkSession.sparkContext, shared.value
    weights = new_weights(len(vocabulary.unit_tokens), len(vocabulary.starts) - 1)
    repeats = min(MOST_REPEATS, -(-LEAST_DRAWS // max(1, tokens)))
    piece = 1 << 14

    def one_pass(k: int, start: list[np.ndarray]) -> list[np.ndarray]:
        sent = sc.broadcast(start)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            v = shared.value
            trainer, end = Trainer(sent.value, Shares(v.unit_tokens, v.starts), RATE / (k + 1), k), v.end
            for b in batches:
                for _, _, hashes, endings, row in _tokens(b.column(0)):
                    now = v.units(hashes, endings)
                    one, two = _contexts(now, row, end)
                    for _ in range(repeats):
                        trainer.learn(two, one, now)
            if trainer.drawn:
                flat = np.concatenate([w.ravel() for w in trainer.weights])
                pieces = [flat[i:i + piece].tobytes() for i in range(0, len(flat), piece)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array([float(trainer.drawn)] * len(pieces)), pa.array(pieces, pa.binary())], ["piece", "n", "weights"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, list] = {}
            for b in batches:
                for i, n, w in zip(*(c.to_pylist() for c in b.columns)):
                    total = sums.setdefault(i, [0.0, 0.0])
                    total[0] += n
                    total[1] = total[1] + n * np.frombuffer(w, np.float32).astype(float)
            if sums:
                yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([n for n, _ in sums.values()]),
                                                  pa.array([(w / n).astype(np.float32).tobytes() for n, w in sums.values()], pa.binary())], ["piece", "n", "weights"])

        kind = "piece int, n double, weights binary"
        part = texts.filter(F.pmod(F.xxhash64("text"), F.lit(PASSES)) == k).select("text")
        made = part.mapInArrow(run, kind).repartition("piece").mapInArrow(add, kind).collect()  # one model
        sent.destroy()
        if not made:
            return start
        flat = np.concatenate([np.frombuffer(r.weights, np.float32) for r in sorted(made, key=lambda r: r.piece)])
        return [x.reshape(w.shape) for x, w in zip(np.split(flat, np.cumsum([w.size for w in start])[:-1]), start)]

    for k in range(PASSES if tokens else 0):
        weights = one_pass(k, weights)
    return weights


# --- scores ---------------------------------------------------------------

_PARTIAL = "word long, n long, n_tokens long, n_known long, counted double, model double"


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of each row of ``docs``, learned from ``training`` (column text).

    Scores are log10 probabilities. Rows that share an id should be equal; they are scored once and come back repeated.
    """
    sc = docs.sparkSession.sparkContext
    training = training.select(F.col(text_col).cast("string").alias("text"))
    counts = stored(count_words(training), "word-counts")
    vocabulary = build_vocabulary(counts)
    shared = sc.broadcast(vocabulary)
    model = sc.broadcast(fit(training, shared, vocabulary.tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        m, end = Model(model.value, Shares(v.unit_tokens, v.starts)), v.end
        room = np.log10(v.unit_tokens + v.unit_words + 1)
        for b in batches:
            for first, rows, hashes, endings, row in _tokens(b.column(1)):
                now = v.units(hashes, endings)
                one, two = _contexts(now, row, end)
                chance = m.log_chances(two, one, now) / math.log(10) - room[now]
                at = np.minimum(np.searchsorted(v.frequent, hashes), max(0, len(v.frequent) - 1))
                common = v.frequent[at] == hashes if len(v.frequent) else np.zeros(len(hashes), bool)
                known = np.where(common, v.counts[at], 0) if len(v.frequent) else np.zeros(len(hashes))
                sums = [np.bincount(row, x, rows) for x in (None, common, np.log10(known + 1), chance)]
                # A row for each text, and one for each of its words whose count has yet to be looked up.
                rest = np.flatnonzero(~common)
                ids = b.column(0).slice(first, rows)
                no = np.zeros(len(rest))
                key = mix(np.arange(first, first + rows, dtype=np.uint64) + hashes[np.searchsorted(row, np.arange(rows))])
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([ids, ids.take(pa.array(row[rest]))]), pa.array(np.concatenate([key, hashes[rest]]).view(np.int64)),
                     pa.array(np.repeat([0, 1], [rows, len(rest)])),
                     *[pa.array(np.concatenate([x, no]).astype(np.int64)) for x in sums[:2]], *[pa.array(np.concatenate([x, no])) for x in sums[2:]]],
                    ["id", "word", "n", "n_tokens", "n_known", "counted", "model"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, f"id {kind}, {_PARTIAL}")
    rare = counts.filter(F.col("n") < max(1.0, vocabulary.tokens * FREQUENT_SHARE)).select("word", F.col("n").alias("count"))
    found = (rows.join(rare, "word", "left")
             .groupBy("id").agg(F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("n_known"),
                                F.sum(F.col("counted") + F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("counted"), F.sum("model").alias("model"),
                                F.count(F.when(F.col("n") == 0, 1)).alias("copies")))
    each = [F.col(c) / F.col("copies") for c in ("n_tokens", "n_known", "counted", "model")]
    return (found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(F.col("id").alias(id_col), each[0].cast("long").alias("n_tokens"), each[1].cast("long").alias("n_known"),
                    F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                    (each[2] - each[0] * math.log10(vocabulary.tokens + vocabulary.words + 1)).alias("base_score"), (each[2] + each[3]).alias("score")))
