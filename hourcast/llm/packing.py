"""Texts packed into fixed-length token sequences, with as few sequences as possible.

Only texts longer than a sequence are cut: into full sequences, after a first
piece that holds the rest. What remains is bin packing of lengths below the
sequence length, of which there are few distinct ones however many texts there
are. The plan is therefore made over counts by length:

1. Martello-Toth reduction: for each open length, longest first, find a small
   set (one, two or three lengths) that dominates every other way to fill its
   sequence, fix it for good, and shrink the counts. A length without such a
   set waits until others have shrunk; passes go on until one fixes nothing.
2. Best fit, longest first, for what no set provably dominates.

Each step moves whole runs of equal pieces, so the plan is a short list of
(length, range of pieces, range of sequences, offset). Pieces then take their
places by their number among pieces of the same length; Spark derives those
numbers from per-task counts, so no task sees all pieces of a length.

Defined results: a null text is an empty one, a single end token; the name of a
special token in a text is that token, as the tokenizer has it; equal texts and repeated rows are
packed each; an empty table gives no pieces.
"""

from __future__ import annotations

import base64
import math
import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.sources.workspace import work_root

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: Its id follows those of the vocabulary.
SPECIAL_TOKEN = "<|endoftext|>"
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Words whose ids a task keeps at hand; beyond that it starts afresh.
_WORDS_KEPT = 400_000
# How the vocabulary's tokenizer splits text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenBytes(dict):
    """The ids of texts as little-endian 32-bit numbers, each word looked up once.

    The tokenizer never joins what stands before a space to the space, except
    where that space is inside a run of white space; a text with such a run is
    encoded whole, and so is one with the name of a special token.
    """

    def __init__(self, tokenizer_dir: str):
        import tiktoken
        with open(os.path.join(tokenizer_dir, VOCABULARY), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.special = {SPECIAL_TOKEN: len(ranks)}
        self.encoder = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=self.special)

    def __missing__(self, word: str) -> bytes | None:
        """Ids of a space and the word; none if the word begins in white space or is empty."""
        ids = None if not word or word[0].isspace() else self.whole(" " + word)
        if len(self) >= _WORDS_KEPT:
            self.clear()
        self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return array("I", self.encoder.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        if SPECIAL_TOKEN in text:
            return array("I", self.encoder.encode(text, allowed_special="all")).tobytes()
        first, *rest = text.split(" ")
        try:
            return self.whole(first) + b"".join(map(self.__getitem__, rest))
        except TypeError:
            return self.whole(text)


def pieces(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text",
           sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """(id, piece, start, length, ids_crc32) of every piece, with the task that made it and its number there among pieces of its length."""
    end = array("I", [END_TOKEN]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task, seen = TokenBytes(tokenizer_dir), TaskContext.get().partitionId(), defaultdict(int)
        for b in batches:
            rows = []
            for i, text in enumerate(b.column(1)):
                ids = tokens.encode(text.as_py() or "") + end
                count, start = len(ids) // 4, 0
                stop = count % sequence_tokens or sequence_tokens
                piece = 0
                while start < count:
                    length = stop - start
                    rows.append((i, piece, start, length, zlib.crc32(ids[4 * start:4 * stop]), seen[length]))
                    seen[length] += 1
                    start, stop, piece = stop, stop + sequence_tokens, piece + 1
            at, *columns = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(at)), pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:]), pa.array(np.full(len(at), task, np.int64))],
                ["id", "piece", "start", "length", "ids_crc32", "number", "task"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long, number long, task long"))


# --- the plan -------------------------------------------------------------

class _Counts:
    """How many pieces of each length are open."""

    def __init__(self, counts: dict[int, int]):
        self.left = {k: n for k, n in counts.items() if n}
        self.lengths = sorted(self.left)

    def take(self, length: int, n: int) -> None:
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]
            self.lengths.pop(bisect_left(self.lengths, length))

    def give_back(self, length: int) -> None:
        if length not in self.left:
            insort(self.lengths, length)
        self.left[length] = self.left.get(length, 0) + 1

    def most(self, room: int) -> int | None:
        """The largest open length that fits."""
        i = bisect_left(self.lengths, room + 1)
        return self.lengths[i - 1] if i else None

    def smallest(self, n: int) -> float:
        """The n shortest open pieces' total length; endless if there are fewer."""
        total = 0
        for length in self.lengths[:n]:
            used = min(n, self.left[length])
            total, n = total + used * length, n - used
        return math.inf if n else total


def dominating_set(counts: _Counts, capacity: int, length: int) -> tuple[int, ...] | None:
    """Lengths that fill the sequence of a piece at least as well as any other choice, if that can be proven.

    Alone, if nothing fits beside it. With the largest piece that fits, if
    that fills the sequence or if no two pieces fit. With two pieces that fill
    the sequence, if no three fit, the larger is the largest that fits and no
    pair has a smaller half above the smaller one: any choice can then be
    exchanged for these, piece by piece.
    """
    counts.take(length, 1)  # what stands beside it is chosen from the others
    try:
        room = capacity - length
        mate = counts.most(room)
        if mate is None:
            return (length,)
        if mate == room or counts.smallest(2) > room:
            return length, mate
        other = room - mate
        if (counts.left.get(other, 0) > (other == mate) and counts.smallest(3) > room and counts.most(room // 2) <= other):
            return length, mate, other
        return None
    finally:
        counts.give_back(length)


def plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, given how many there are of each length: (length, first piece, pieces, first sequence, offset).

    The i-th piece of a row goes to its i-th sequence.
    """
    open_, used, out, sequences = _Counts(counts), defaultdict(int), [], 0

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        out.append((length, used[length], n, sequence, offset))
        used[length] += n
        open_.take(length, n)

    fixed = True
    while fixed:
        fixed = False
        for length in open_.lengths[::-1]:
            while length in open_.left and (chosen := dominating_set(open_, capacity, length)):
                n = min(open_.left[x] // chosen.count(x) for x in chosen)
                offset = 0
                for x in chosen:
                    put(x, n, sequences, offset)
                    offset += x
                sequences += n
                fixed = True

    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: runs of sequences (first, how many)
    sizes: list[int] = []

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if not rooms[room]:
                insort(sizes, room)
            rooms[room].append((first, n))

    while open_.lengths:
        length = open_.lengths[-1]
        i = bisect_left(sizes, length)
        if i < len(sizes):
            room = sizes[i]
            first, n = rooms[room].pop()
            if not rooms[room]:
                sizes.pop(i)
            taken = min(n, open_.left[length])
            leave(room, first + taken, n - taken)
            put(length, taken, first, capacity - room)
            leave(room - length, first, taken)
        else:
            each = capacity // length
            n = max(1, open_.left[length] // each)
            each = min(each, open_.left[length])
            for k in range(each):
                put(length, n, sequences, k * length)
            leave(capacity - each * length, sequences, n)
            sequences += n
    return out


def pack(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text",
         sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset) of every piece of every text."""
    spark = docs.sparkSession
    work_root(spark)
    made = pieces(docs, tokenizer_dir, id_col, text_col, sequence_tokens).checkpoint()
    by_task = made.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most one row for each length up to the sequence's
    places = spark.createDataFrame(plan(counts, sequence_tokens) or [(0, 0, 0, 0, 0)], "length long, from_number long, n long, sequence long, offset long")
    numbered = made.join(firsts, ["task", "length"]).withColumn("number", F.col("number") + F.col("first"))
    return (numbered.join(F.broadcast(places), "length")  # some thousand rows, whatever the number of texts
            .filter("number >= from_number AND number < from_number + n")
            .select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.col("number") - F.col("from_number")).alias("sequence_id"), "offset"))
