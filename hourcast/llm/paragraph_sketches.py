"""What differs between two versions of a text, by paragraphs, from small sketches.

A text is cut at line ends, and within lines after words that a hash picks, so
an edit moves no cut but those beside it. Each piece has a 64-bit digest: 48 bits of
hash and 16 that check them. A sketch is an invertible Bloom lookup table: every
digest is added to one cell in each of three rows, and a cell holds the number
and the sum of its digests.

Sketches subtract cell by cell, which leaves only what differs. A cell with one
digest left shows it; taking that out of its other cells shows more, until none
is left. If some remain, both versions are sketched again with four times the
cells. The fingerprint of a text is its smallest sketch, of equal length for all
texts.

All texts of a block share the array operations, and blocks are bounded in
bytes. Defined results: a null text is empty; equal texts have equal
fingerprints and likeness 1, two empty ones too; repeated pieces count as often
as they occur; repeated rows come back repeated.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.words import hash_spans, mix, text_blocks

ROWS = 3
#: Cells in a row of a fingerprint, a power of two.
WIDTH = 8
GROWTH = 4
#: One word in so many ends a piece.
PIECE_WORDS = 8
#: Longer pieces are cut at this length.
PIECE_BYTES = 512
_WINDOW = 8
#: Recovering takes a few rounds. Sums that look like a digest by chance can go on for ever; larger sketches tell them apart.
MOST_ROUNDS = 64
_CHECK = np.uint64(0xFFFF)
_OCCURRENCE = np.uint64(0x9E3779B97F4A7C15)


def _checked(h: np.ndarray) -> np.ndarray:
    """Digests: the upper 48 bits of a hash, and 16 bits that follow from them."""
    upper = h & ~_CHECK
    return upper | (mix(upper + np.uint64(1)) >> np.uint64(48))


def digests(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(digest, text) of every piece of the texts ``data[offsets[i]:offsets[i + 1]]``."""
    space = np.flatnonzero((data == 32) | (data == 10))
    text = np.searchsorted(offsets, space, side="right") - 1
    padded = np.concatenate([np.zeros(_WINDOW, np.uint8), data])
    before = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[space]  # the eight bytes in front
    cut = (data[space] == 10) | (mix(before) % np.uint64(PIECE_WORDS) == 0) & (space - offsets[text] >= _WINDOW)
    edge = np.zeros(len(data) + 1, bool)
    edge[space[cut] + 1] = edge[offsets] = True
    edge = np.flatnonzero(edge)
    parts = -(-np.diff(edge) // PIECE_BYTES)
    starts = np.repeat(edge[:-1], parts) + PIECE_BYTES * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    ends = np.append(starts[1:], edge[-1])
    text = np.searchsorted(offsets, starts, side="right") - 1
    h = hash_spans(data, starts, ends)
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    place = np.arange(len(h))
    occurrence = place - np.maximum.accumulate(np.where(new, place, 0))
    return _checked(mix(h + occurrence.astype(np.uint64) * _OCCURRENCE)), text


def _cells(keys: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """The cells of each digest, one in each row of its text's sketch."""
    h = mix(mix(keys))
    return np.stack([(text * ROWS + row) * width + (h >> np.uint64(21 * row) & np.uint64(width - 1)).astype(np.int64) for row in range(ROWS)])  # other bits for each row


def sketch(keys: np.ndarray, text: np.ndarray, texts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(digests, their sum) in each cell."""
    count, total = np.zeros(texts * ROWS * width, np.int64), np.zeros(texts * ROWS * width, np.uint64)
    for cells in _cells(keys, text, width):
        count += np.bincount(cells, minlength=len(count))
        np.add.at(total, cells, keys)
    return count, total


def peel(count: np.ndarray, total: np.ndarray, texts: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(digest, text, 1 or -1) of what a difference of sketches holds, and which texts' differences were recovered wholly."""
    found = []
    changed = np.arange(len(count))
    for _ in range(MOST_ROUNDS):
        at = changed[np.abs(count[changed]) == 1]
        sign = count[at]
        keys = np.where(sign > 0, total[at], np.uint64(0) - total[at])
        text = at // (ROWS * width)
        row = at // width % ROWS
        sure = (_checked(keys) == keys) & (_cells(keys, text, width)[row, np.arange(len(at))] == at)
        keys, text, sign = keys[sure], text[sure], sign[sure]
        if not len(keys):
            break
        order = np.lexsort((keys, text))
        keys, text, sign = keys[order], text[order], sign[order]
        first = np.ones(len(keys), bool)
        first[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
        keys, text, sign = keys[first], text[first], sign[first]
        changed = _cells(keys, text, width)
        for cells in changed:
            np.subtract.at(count, cells, sign)
            np.subtract.at(total, cells, np.where(sign > 0, keys, np.uint64(0) - keys))
        changed = changed.ravel()
        found.append((keys, text, sign))
    left = ((count != 0) | (total != 0)).reshape(texts, -1).any(1)
    keys, text, sign = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return keys, text, sign, ~left


Pieces = tuple[np.ndarray, np.ndarray]


def _of(pieces: Pieces, wanted: np.ndarray, texts: int) -> Pieces:
    """The pieces of some texts, which are numbered anew."""
    number = np.full(texts, -1)
    number[wanted] = np.arange(len(wanted))
    text = number[pieces[1]]
    return pieces[0][text >= 0], text[text >= 0]


def differences(old: Pieces, new: Pieces, texts: int) -> Iterator[Pieces]:
    """(digest, text) of the pieces that only the old versions have, then of those that only the new ones have."""
    width, open_texts, gone, come = WIDTH, np.arange(texts), [], []
    while len(open_texts):
        n = len(open_texts)
        (count, total), (others, sums) = (sketch(*_of(x, open_texts, texts), n, width) for x in (old, new))
        keys, text, sign, done = peel(count - others, total - sums, n, width)
        for side, out in ((1, gone), (-1, come)):
            sure = done[text] & (sign == side)
            out.append((keys[sure], open_texts[text[sure]]))
        open_texts, width = open_texts[~done], width * GROWTH
    for out in (gone, come):
        yield tuple(map(np.concatenate, zip(*out)))


def _written(pieces: Pieces, texts: int) -> pa.Array:
    """Each text's fingerprint in Base64."""
    count, total = (x.reshape(texts, ROWS * WIDTH) for x in sketch(*pieces, texts, WIDTH))
    return pa.array([base64.b64encode(c.tobytes() + t.tobytes()).decode() for c, t in zip(count.astype("<i4"), total.astype("<u8"))], pa.string())


def _lists(pieces: Pieces, texts: int) -> pa.Array:
    order = np.lexsort(pieces)
    ends = np.cumsum(np.bincount(pieces[1], minlength=texts))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(pieces[0][order].view(np.int64)))


def compare_versions(docs: DataFrame, versions: list[str], id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Each text's fingerprint, and what other versions of it in the same row change.

    The result has the id, the columns in ``keep``, ``fingerprint``, and for each column in ``versions``
    a struct of its ``fingerprint``, the digests of ``removed`` and ``added``
    paragraphs, and ``likeness``: the share of both versions' paragraphs that
    they have in common, from 0 to 1.
    """
    version = "struct<fingerprint:string,removed:array<long>,added:array<long>,likeness:double>"
    kept, made_of = [f"k{i}" for i in range(len(keep))], [f"t{i}" for i in range(1 + len(versions))]
    names = ["id", *kept, "fingerprint", *made_of[1:]]
    fields = ["fingerprint", "removed", "added", "likeness"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, texts, data, offsets in text_blocks(b.column("t0")):
                part = b.slice(first, texts)
                old = digests(data, offsets)
                made = [*part.select(["id", *kept]).columns, _written(old, texts)]
                for other in made_of[1:]:
                    (_, _, data, offsets), = text_blocks(part.column(other), 1 << 62)
                    new = digests(data, offsets)
                    removed, added = differences(old, new, texts)
                    each = [np.bincount(x[1], minlength=texts) for x in (old, removed, added)]
                    union = each[0] + each[2]
                    likeness = np.where(union > 0, (each[0] - each[1]) / np.maximum(union, 1), 1.0)
                    made.append(pa.StructArray.from_arrays([_written(new, texts), _lists(removed, texts), _lists(added, texts), pa.array(likeness)], fields))
                yield pa.RecordBatch.from_arrays(made, names)

    rows = docs.select(F.col(id_col).alias("id"), *[F.col(c).alias(k) for c, k in zip(keep, kept)],
                       *[F.col(c).cast("string").alias(t) for c, t in zip([text_col, *versions], made_of)])
    schema = ", ".join([*(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ["id", *kept]), "fingerprint string", *(f"{t} {version}" for t in made_of[1:])])
    return rows.mapInArrow(run, schema).toDF(id_col, *keep, "fingerprint", *versions)
