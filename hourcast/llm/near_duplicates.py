"""SimHash near-duplicates, found by anchor-point covering.

Each text gets a 64-bit fingerprint: of its word shingles' hashes, every bit
that more than half of them set. Two texts are linked if their fingerprints
differ in at most ``MAX_BITS`` bits, and a group is everything that links
reach.

Finding all such pairs without comparing everything: if two fingerprints
differ in at most 3 bits, one of their two 32-bit halves differs in at most 1.
In each half, the anchors are the words of the [31,26] Hamming code, which
covers all 31-bit words with radius 1. A fingerprint belongs to its nearest
anchor and is replicated to every anchor within radius plus threshold
(1 + 1 bits; 1 or 16 of them). Any linked pair therefore meets at the
nearest anchor of either, where full fingerprints are compared. A cell takes a
2^-22 share of differing fingerprints, whatever the number of texts.

Defined results: a null or blank text has fingerprint zero and is linked like
any other; equal texts share a fingerprint and meet as one row; repeated rows
come back repeated; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.storage import one_row_per_id
from hourcast.llm.words import LOWER_BYTES
from hourcast.sources.workspace import work_root

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
_EDGES_HELD = 2_000_000


# --- fingerprints ---------------------------------------------------------

def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; zero if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER_BYTES).split()
    if not words:
        return 0
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    width = min(shingle_words, len(words))
    starts = [0, *(gaps[:len(words) - width] + 1).tolist()]
    ends = [*gaps[width - 1:].tolist(), len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], HASH_SEED) for a, b in zip(starts, ends)), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[i:i + 4096].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint as a signed long) of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in b.column(1)), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


# --- anchors --------------------------------------------------------------

def _syndrome(word: np.ndarray) -> np.ndarray:
    """Of 31-bit words: zero for an anchor, else the place (from 1) of the bit that differs from the nearest."""
    out = np.zeros(len(word), np.uint64)
    for bit in range(5):
        mask = sum(1 << (place - 1) for place in range(1, 32) if place >> bit & 1)
        out |= (np.bitwise_count(word & np.uint64(mask)) & 1).astype(np.uint64) << np.uint64(bit)
    return out


def anchors(word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All anchors within 2 bits of 31-bit words: (index of the word, anchor, whether it is the nearest)."""
    flips = np.concatenate([[0], 1 << np.arange(31)]).astype(np.uint64)  # by place; 0: none
    s = _syndrome(word)
    index, anchor, nearest = [np.arange(len(word))], [word ^ flips[s]], [np.ones(len(word), bool)]
    off = np.flatnonzero(s)
    for place in range(1, 32):
        other = s[off] ^ np.uint64(place)
        at = other > place  # each pair of places once; other is 0 for the nearest
        index.append(off[at])
        anchor.append(word[off[at]] ^ flips[place] ^ flips[other[at]])
        nearest.append(np.zeros(at.sum(), bool))
    return np.concatenate(index), np.concatenate(anchor), np.concatenate(nearest)


def _replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 20_000):
            b = whole.slice(start, 20_000)
            prints = b.column(0).to_numpy().view(np.uint64)
            ids = b.column(1).to_numpy()
            for half in (0, 1):
                index, anchor, nearest = anchors(prints >> np.uint64(32 * half) & np.uint64(0x7FFFFFFF))
                cell = anchor << np.uint64(1) | np.uint64(half)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell.view(np.int64)), pa.array(prints[index].view(np.int64)), pa.array(ids[index]), pa.array(nearest)],
                    ["cell", "fingerprint", "id", "nearest"])


def _star(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same groups as the links a-b, with one link from each member to its group's smallest."""
    names, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(names))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    own = np.flatnonzero(root != np.arange(len(names)))
    return names[own], names[root[own]]


def _links(max_bits: int):
    """Compares the rows of each cell, which arrive next to each other; returns star-shaped links, never all pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for b in _with_end(batches):
            new = [b.column(i).to_numpy(zero_copy_only=False) for i in range(4)] if b is not None else None
            rows = [np.concatenate(x) for x in zip(held, new)] if held and new else new or held
            if rows is None:
                return
            cell = rows[0]
            full = len(cell) if b is None else int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            held = [x[full:] for x in rows]
            found = _compare(*[x[:full] for x in rows], max_bits)
            if len(found[0]):
                yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["src", "dst"])

    return run


def _with_end(batches):
    yield from (b for b in batches if b.num_rows)
    yield None


def _compare(cell, prints, ids, nearest, max_bits) -> tuple[np.ndarray, np.ndarray]:
    a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    new_a, new_b, count = [], [], 0
    prints = prints.view(np.uint64)
    at, step = np.arange(len(cell)), 0
    while len(at):
        step += 1
        at = at[at + step < len(cell)]
        at = at[cell[at] == cell[at + step]]
        near = at[(nearest[at] | nearest[at + step]) & (np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits)]
        new_a.append(ids[near])
        new_b.append(ids[near + step])
        count += len(near)
        if count > _EDGES_HELD or not len(at):
            a, b = _star(np.concatenate([a, *new_a]), np.concatenate([b, *new_b]))
            new_a, new_b, count = [], [], 0
    return a, b


# --- groups ---------------------------------------------------------------

def connected(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in ``links`` (src, dst) but the smallest of its component, which component_id names.

    Alternates two steps that never raise a degree beyond the links at hand:
    hand larger neighbours to the smallest neighbour, then do so for smaller
    ones. Each round is checkpointed, so a lost executor costs one round.
    """
    def smallest(edges):
        return edges.groupBy("u").agg(F.min("v").alias("m"))

    def mark(edges):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    edges = links.filter("src <> dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct().checkpoint()
    before = None
    while (now := mark(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(smallest(both), "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        low = smallest(large)
        edges = (large.join(low, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(low.select("u", F.col("m").alias("v"))).distinct().checkpoint())
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint as 16 hex digits, component_id: the smallest id that links reach) of each row.

    ``max_bits`` may be at most 3, the distance for which the anchors are complete.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("anchors cover distances of 0 to 3 bits")
    work_root(docs.sparkSession)
    prints = with_fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    kinds = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    cells = kinds.filter("id IS NOT NULL").select("fingerprint", "id").mapInArrow(_replicate, "cell long, fingerprint long, id long, nearest boolean")
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_links(max_bits), "src long, dst long")
    groups = (kinds.join(connected(links), "id", "left")
              .select("fingerprint", F.coalesce("component_id", "id").alias("component_id")))
    return (prints.join(groups, "fingerprint")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the row with the smallest id stays.

    Rows without an id are not compared and stay. Where an id is repeated, one of its rows stays.
    """
    found = near_duplicates(docs, id_col, text_col, **settings).select(id_col, "component_id").checkpoint()
    gone = found.filter(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    kept = docs.join(gone, id_col, "left_anti").select(docs.columns)
    return one_row_per_id(kept, found.select(id_col), id_col)
