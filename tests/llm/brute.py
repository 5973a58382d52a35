"""Plain single-process versions of what the training-data operators compute."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import xxhash

UPPER = {c: c + 32 for c in range(65, 91)}
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def held_out(doc_id: int, folds: int, fold: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def contamination(docs: dict, items: list[tuple]) -> dict:
    """id -> (n_words, n_hit, item ids as sorted strings)."""
    phrases: dict[tuple, set] = {}
    for item, text in items:
        words = ALPHANUMERIC.findall((text or "").translate(UPPER))
        for i in range(max(1, len(words) - 9) if words else 0):
            phrases.setdefault(tuple(words[i:i + 10]), set()).add(str(item))
    lengths, out = {len(p) for p in phrases}, {}
    for name, text in docs.items():
        words, hit, found = ALPHANUMERIC.findall((text or "").translate(UPPER)), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if (p := tuple(words[i:i + n])) in phrases:
                    hit.update(range(i, i + n))
                    found |= phrases[p]
        out[name] = (len(words), len(hit), sorted(found))
    return out


def fingerprint(text: str | None) -> int:
    words = SPACED.findall((text or "").translate(UPPER))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], bits: int = 3) -> dict[int, int]:
    """id -> smallest id that links reach."""
    ids = sorted(prints)
    values, root = np.array([prints[i] for i in ids], np.uint64), {i: i for i in ids}

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, name in enumerate(ids):
        for j in np.flatnonzero(np.bitwise_count(values[i + 1:] ^ values[i]) <= bits):
            a, b = find(name), find(ids[i + 1 + int(j)])
            root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def unigram(docs: dict[int, str | None], training: list[str | None]) -> dict:
    """id -> (tokens, known tokens, training tokens, log10 probability with one added to each count)."""
    split = lambda text: [*SPACED.findall((text or "").translate(UPPER)), None]
    counts = Counter(t for text in training for t in split(text))
    total = sum(counts.values())
    return {i: (len(t := split(text)), sum(counts[w] > 0 for w in t), total,
                sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)) for i, text in docs.items()}


def payload_digest(html: str | None) -> tuple[int, str]:
    data = (html or "").encode()
    return len(data), base64.b32encode(hashlib.sha1(data).digest()).decode()
