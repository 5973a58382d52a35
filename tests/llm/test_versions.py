"""Conversation repair, paragraph sketches and Merkle manifests against plain versions of them, on small made-up rows."""

import hashlib
import heapq
import itertools
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hourcast.llm import conversation_repair, merkle_manifest, paragraph_sketches
from hourcast.llm.words import text_blocks


def _search(symbols):
    """The cheapest edits, found by trying them one at a time in order of cost and audit."""
    after, ways, seen = {0: 2, 1: 2, 2: 3, 3: 2}, [(0, "", 0, 0)], set()
    while True:
        cost, audit, row, state = heapq.heappop(ways)
        if row == len(symbols) and state in (0, 3):
            return cost, audit
        if (row, state) in seen:
            continue
        seen.add((row, state))
        heapq.heappush(ways, (cost + 5, audit + "I", row, after[state]))
        if row < len(symbols):
            role, fault = symbols[row]
            heapq.heappush(ways, (cost + 2, audit + "D", row + 1, state))
            if fault != "x":
                cost += 5 * (fault == "t")
                heapq.heappush(ways, (cost + 1, audit + "R", row + 1, after[state]))
                keeps = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}.get(role, {}).get(state)
                if keeps:
                    heapq.heappush(ways, (cost, audit + "K", row + 1, keeps))


@pytest.mark.parametrize("length", range(5))
def test_edits_are_the_cheapest_and_first_of_all(length):
    for symbols in itertools.product(["s-", "u-", "a-", "ut", "at", "-x", "t-"], repeat=length):
        assert conversation_repair.cheapest_edits(list(symbols)) == _search(symbols)


def test_long_runs_and_many_runs_are_repaired_alike():
    r = random.Random(3)
    for _ in range(20):
        symbols = [s for _ in range(150) for s in [r.choice(["u-", "a-", "at", "-x", "s-"])] * r.choice([1, 1, 2, 9])]
        assert conversation_repair.cheapest_edits(symbols) == _search(symbols)


def test_repair_of_odd_conversations(spark):
    # Made-up turns: a missing number, a repeat, a blank one, one cut short, nulls.
    rows = [(1, 0, "user", "Hi."), (1, 2, "assistant", "Yes?"), (1, 3, "assistant", "Yes?"), (1, 4, "user", " \t"), (2, None, None, None), (2, None, "user", "and then"),
            (3, 1, "system", "Be kind."), (3, 2, "user", "Go! "), (None, 1, "user", "Lost."), (None, 2, "assistant", "Found.")]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], "conv_id long, turn long, role string, text string, audit string, rows string")
    got = {r.conv_id: r for r in conversation_repair.repair(turns).collect()}
    assert tuple(got[1])[1:8] == (1, 1, 1, 0, 1, 4, "KKDD")
    assert tuple(got[2])[1:8] == (0, 1, 0, 1, 1, 4, "DD") and got[2].messages == []
    assert got[3].audit == "RR" and got[3].cost == 2
    assert got[None].audit == "KK" and [m.text for m in got[None].messages] == ["Lost.", "Found."]
    assert conversation_repair.repair(turns.limit(0)).count() == 0


def _versions(seed):
    r = random.Random(seed)
    line = lambda: " ".join("".join(r.choices("abcdeé", k=r.randint(1, 7))) for _ in range(r.randint(1, 40)))
    old = [[line() for _ in range(r.choice([0, 1, 3, 20, 300]))] for _ in range(60)]
    new = [[x for x in lines if r.random() > 0.1] + [line()] * r.choice([0, 1, 3]) for lines in old]
    return ["\n".join(x) for x in old] + ["", "same", "Te " * 900], ["\n".join(x) for x in new] + ["", "same", "Te " * 700]


def test_sketches_recover_all_that_differs():
    pieces = []
    for texts in _versions(7):
        (_, n, data, offsets), = text_blocks(pa.array(texts), 1 << 62)
        pieces.append(paragraph_sketches.digests(data, offsets))
    gone, come = paragraph_sketches.differences(*pieces, n)
    sets = lambda x: [{int(k) for k in x[0][x[1] == i]} for i in range(n)]
    old, new = map(sets, pieces)
    assert sets(gone) == [a - b for a, b in zip(old, new)] and sets(come) == [b - a for a, b in zip(old, new)]


def test_versions_are_compared_row_by_row(spark):
    old, new = _versions(8)
    rows = [(i, a, b, "x") for i, (a, b) in enumerate(zip(old, new))] + [(100, None, "", "x"), (101, None, "new", "x"), (0, old[0], old[0], "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, later string, fingerprint string")
    got = paragraph_sketches.compare_versions(docs, ["later"], keep=["text"]).collect()
    assert got[0].asDict().keys() == {"doc_id", "text", "fingerprint", "later"} and len(got) == len(rows)
    prints = {}
    for r in got:
        assert prints.setdefault(r.text or "", r.fingerprint) == r.fingerprint
        assert (r.later.likeness == 1) == (r.fingerprint == r.later.fingerprint and not r.later.added and not r.later.removed) and 0 <= r.later.likeness <= 1
    assert [r.later.likeness for r in got if r.doc_id in (100, 101)] == [1, 0]
    assert paragraph_sketches.compare_versions(docs.limit(0), ["later"]).count() == 0


def _tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([hashlib.sha256("".join(levels[-1][i:i + 2]).encode()).hexdigest() for i in range(0, len(levels[-1]), 2)])
    return levels[-1][0]


def test_manifest_equals_a_tree_built_in_order(spark):
    # Ids far apart, below zero, in a group of 700 and in small ones; some without a group or an id.
    ids = [*range(-300, 400), *(10**12 + 7 * i for i in range(40)), 5 * 10**15]
    rows = [(i, None if i % 50 == 3 else "b" if i > 399 else "a", f"text {i}") for i in ids]
    docs = spark.createDataFrame([*rows, rows[0], (None, "a", "lost")], "doc_id long, lang string, text string").withColumn("digest", F.lit("x"))
    digest = merkle_manifest.row_digest("doc_id", "lang", "text")
    got = {r.doc_id: r for r in merkle_manifest.build_manifest(docs, digest).withColumn("folded", merkle_manifest.folded_root("leaf", F.col("proof"))).collect()}
    framed = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {r[0]: hashlib.sha256("".join(map(framed, r)).encode()).hexdigest() for r in rows}
    subroots = {g: _tree([leaf[r[0]] for r in rows if r[1] == g]) for g in (None, "a", "b")}
    assert got.keys() == set(ids) and {r.root for r in got.values()} == {_tree(list(subroots.values()))}
    for r in rows:
        assert got[r[0]].leaf == leaf[r[0]] and got[r[0]].subroot == subroots[r[1]] and got[r[0]].folded == got[r[0]].root
    assert merkle_manifest.build_manifest(docs.limit(0), digest).count() == 0
