"""Benchmark passages in training texts, found with an FM-index per shard.

A task cuts its texts into shards and indexes each shard's words: the
Burrows-Wheeler transform in a wavelet matrix, with sampled suffix positions.
All benchmark phrases are then searched backwards at once, ranks in the
matrix narrowing each phrase's range of suffixes word by word. Occurrences are
located by walking to the nearest sampled position, and the places they cover
are merged into spans.

A word that no phrase has can't be part of an occurrence. The index therefore
leaves out such words, and stretches between them that are too short for the
shortest phrase. What is found is the same; only the index is smaller.

Words are runs of digits, letters a-z (A-Z lower-cased) and non-ASCII
characters. A phrase is ``PHRASE_WORDS`` consecutive words of a benchmark
item, or all of an item that has fewer. Defined results: null, blank and
wordless texts have no words and no hits; a null or wordless item has no
phrase; repeated rows are each searched; an empty benchmark finds nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.words import ALPHANUMERIC, BLOCK_BYTES, blocks

PHRASE_WORDS = 10
SHARD_BYTES = 16 * BLOCK_BYTES
SAMPLE_EVERY = 8
#: Benchmark words per search table. Tables are sent to tasks whole; a larger benchmark is searched as several.
TABLE_WORDS = 2_000_000

RESULT = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start:long,end:long>>"


@dataclass
class Phrases:
    """Distinct phrases as rows of symbols (1.. by word, 0: past the phrase's end), and the items that have each."""

    vocabulary: np.ndarray  # sorted word hashes; a word's symbol is its place here, from 1
    symbols: np.ndarray
    lengths: np.ndarray
    item_starts: np.ndarray
    items: np.ndarray


def phrase_table(ids: list, texts: list[str | None], phrase_words: int = PHRASE_WORDS) -> Phrases:
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for b in blocks(pa.array(texts, pa.string()), ALPHANUMERIC):
        hashes.append(b.hashes())
        rows.append(b.row + b.first)
    hashes, rows = np.concatenate(hashes), np.concatenate(rows)
    vocabulary, symbol = np.unique(hashes, return_inverse=True)
    first = np.searchsorted(rows, np.arange(len(texts) + 1))
    found: dict[tuple, set] = {}
    for i, name in enumerate(ids):
        words = tuple((symbol[first[i]:first[i + 1]] + 1).tolist())
        for at in range(max(1, len(words) - phrase_words + 1) if words else 0):
            found.setdefault(words[at:at + phrase_words], set()).add(str(name))
    symbols = np.zeros((len(found), phrase_words), np.int64)
    for i, phrase in enumerate(found):
        symbols[i, :len(phrase)] = phrase
    counts = [len(x) for x in found.values()]
    return Phrases(vocabulary, symbols, (symbols > 0).sum(1), np.concatenate([[0], np.cumsum(counts)]).astype(np.int64),
                   np.array([x for names in found.values() for x in sorted(names)], object))


class WaveletMatrix:
    """Symbols by bit planes, most significant first; how often a symbol stands before a place takes one step per plane."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.planes = []
        for bit in reversed(range(max(1, int(alphabet).bit_length()))):
            ones = symbols >> bit & 1
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            zeros = len(symbols) - int(before[-1])
            self.planes.append((bit, before, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros_like(place)
        for bit, before, zeros in self.planes:
            one = (symbol >> bit & 1).astype(bool)
            ones_start, ones_place = before[start], before[place]
            start = np.where(one, zeros + ones_start, start - ones_start)
            place = np.where(one, zeros + ones_place, place - ones_place)
        return place - start


def _suffix_order(text: np.ndarray, longest: int) -> np.ndarray:
    """Start places of all suffixes in order. Each 0 in ``text`` counts as a symbol of its own, so no run is compared past its end."""
    rank = text + np.int64(len(text))
    gaps = np.flatnonzero(text == 0)
    rank[gaps] = np.arange(len(gaps))
    rank = np.unique(rank, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        behind = np.zeros(len(text), np.int64)
        behind[:-width or None] = rank[width:] + 1
        key = rank * (len(text) + 1) + behind
        order = np.argsort(key, kind="stable")
        steps = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(len(text), np.int64)
        rank[order] = steps
        width *= 2
        if steps[-1] == len(text) - 1 or width > longest:
            return order


class FMIndex:
    """Runs of symbols from 1 on, with one 0 after each run."""

    def __init__(self, text: np.ndarray, alphabet: int, longest_run: int):
        order = _suffix_order(text, longest_run + 1)
        self.last = text[order - 1]  # the transform: the symbol before each suffix
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=alphabet + 1))])
        self.matrix = WaveletMatrix(self.last, alphabet)
        self.sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)  # a run's start always: no walk crosses a 0
        self.position = np.where(self.sampled, order, -1)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for back in range(1, phrases.shape[1] + 1):
            at = np.flatnonzero((lengths >= back) & (high > low))
            symbol = phrases[at, lengths[at] - back]
            low[at] = self.smaller[symbol] + self.matrix.rank(symbol, low[at])
            high[at] = self.smaller[symbol] + self.matrix.rank(symbol, high[at])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text positions of suffixes, each found from the nearest sampled one before it."""
        out, steps = np.empty(len(rows), np.int64), 0
        left, rows = np.arange(len(rows)), rows.copy()
        while len(left):
            done = self.sampled[rows]
            out[left[done]] = self.position[rows[done]] + steps
            left, rows = left[~done], rows[~done]
            symbol = self.last[rows]
            rows = self.smaller[symbol] + self.matrix.rank(symbol, rows)
            steps += 1
        return out


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its count."""
    before = np.concatenate([[0], np.cumsum(counts)])
    return np.arange(before[-1]) + np.repeat(starts - before[:-1], counts)


def _occurrences(symbol: np.ndarray, row: np.ndarray, table: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(word position, phrase) of every occurrence in a shard, given the symbol (0: none) and text of each word."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(symbol) or not len(table.symbols):
        return none
    known = np.concatenate([[False], symbol > 0, [False]])
    change = np.zeros(len(symbol) + 1, bool)
    change[1:-1] = row[1:] != row[:-1]
    starts = np.flatnonzero(known[1:] & (~known[:-1] | change))
    ends = np.flatnonzero(known[:-1] & (~known[1:] | change))
    long = ends - starts >= table.lengths.min()
    starts, counts = starts[long], (ends - starts)[long]
    if not len(starts):
        return none
    places = _ranges(starts, counts + 1)  # with room for the 0 after each run
    text = symbol[np.minimum(places, len(symbol) - 1)]
    text[np.cumsum(counts + 1) - 1] = 0
    index = FMIndex(text, len(table.vocabulary), int(counts.max()))
    low, high = index.search(table.symbols, table.lengths)
    count = np.maximum(high - low, 0)
    return places[index.locate(_ranges(low, count))], np.repeat(np.arange(len(count)), count)


def _merge(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching spans as one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[new], reach[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(starts) - 1]])]


def _search(texts: pa.Array, tables: list) -> Iterator[tuple[int, int, pa.Array]]:
    """Shard by shard: (first text, texts, a struct of RESULT for each). Spans are bytes of the text's UTF-8 form."""
    pending, size = [], 0

    def shard(parts):
        first, rows = parts[0].first, parts[-1].first + parts[-1].rows - parts[0].first
        row = np.concatenate([p.row + (p.first - first) for p in parts])
        starts, ends = np.concatenate([p.starts for p in parts]), np.concatenate([p.ends for p in parts])
        hashes = np.concatenate([p.hashes() for p in parts])
        base = np.concatenate([p.offsets[:-1] for p in parts])
        n_words = np.bincount(row, minlength=rows)
        hit_from, hit_to, pairs = [], [], {}
        for shared in tables:
            table = shared.value if hasattr(shared, "value") else shared
            if not len(table.vocabulary):
                continue
            place = np.minimum(np.searchsorted(table.vocabulary, hashes), len(table.vocabulary) - 1)
            place, phrase = _occurrences(np.where(table.vocabulary[place] == hashes, place + 1, 0), row, table)
            hit_from.append(place)
            hit_to.append(place + table.lengths[phrase])
            for r, p in np.unique(np.stack([row[place], phrase], 1), axis=0).tolist():
                pairs.setdefault(r, set()).update(table.items[table.item_starts[p]:table.item_starts[p + 1]])
        n_hit, spans = np.zeros(rows, np.int64), {}
        if pairs:
            begin, end = _merge(np.concatenate(hit_from), np.concatenate(hit_to))
            for r in sorted(pairs):  # touching spans of two texts are one so far
                lo, hi = np.searchsorted(row, [r, r + 1])
                i, j = max(0, int(np.searchsorted(begin, lo, side="right")) - 1), int(np.searchsorted(begin, hi))
                a, b = np.maximum(begin[i:j], lo), np.minimum(end[i:j], hi)
                a, b = a[a < b], b[a < b]
                n_hit[r] = (b - a).sum()
                spans[r] = [{"start": int(s), "end": int(e)} for s, e in zip(starts[a] - base[r], ends[b - 1] - base[r])]
        return first, rows, pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
             pa.array([sorted(pairs.get(r, ())) for r in range(rows)], pa.list_(pa.string())),
             pa.array([spans.get(r, []) for r in range(rows)], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            ["n_words", "n_hit", "item_ids", "spans"])

    for block in blocks(texts, ALPHANUMERIC):
        pending.append(block)
        size += len(block.data)
        if size >= SHARD_BYTES:
            yield shard(pending)
            pending, size = [], 0
    if pending:
        yield shard(pending)


def search_tables(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                  phrase_words: int = PHRASE_WORDS, table_words: int = TABLE_WORDS) -> list:
    """The benchmark's phrases, broadcast in tables of about ``table_words`` words each."""
    sc, tables, ids, texts, size = benchmark.sparkSession.sparkContext, [], [], [], 0
    for name, text in benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).toLocalIterator():
        ids.append(name)
        texts.append(text)
        size += len(text or "") // 5 + 1
        if size >= table_words:
            tables.append(sc.broadcast(phrase_table(ids, texts, phrase_words)))
            ids, texts, size = [], [], 0
    return tables + ([sc.broadcast(phrase_table(ids, texts, phrase_words))] if ids else [])


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """(id, n_words, n_hit: words inside an occurrence, item_ids, spans to remove) of each text."""
    tables = search_tables(benchmark, phrase_words=phrase_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, rows, found in _search(b.column(1), tables):
                yield pa.RecordBatch.from_arrays([b.column(0).slice(first, rows), *found.flatten()], ["id", "n_words", "n_hit", "item_ids", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {kind}, {RESULT}").withColumnRenamed("id", id_col))


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text; other texts and columns stay as they are."""
    tables = search_tables(benchmark, phrase_words=phrase_words)
    at = docs.columns.index(text_col)

    def clean(text: str, spans: list[dict]) -> str:
        data, kept, end = text.encode("utf-8", "surrogatepass"), [], 0
        for s in spans:
            kept.append(data[end:s["start"]])
            end = s["end"]
        return b"".join([*kept, data[end:]]).decode("utf-8", "surrogatepass")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, rows, found in _search(b.column(at), tables):
                part = b.slice(first, rows)
                spans = found.field("spans")
                if len(spans.flatten()):
                    texts = [clean(t.as_py(), s.as_py()) if len(s) else t.as_py() for t, s in zip(part.column(at), spans)]
                    part = part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))
                yield part

    return docs.mapInArrow(run, docs.schema)

