"""Conversations brought into the order that training needs, by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by turns of
user and assistant in alternation, the assistant's last. Rows are kept (K),
given the role of user or assistant (R), deleted (D), or joined by new empty
turns (I). Blank rows and repeats of an earlier row must go; a row that breaks
off in mid-sentence costs extra if it stays. The audit lists the edits in
order; of equally cheap ones it is the first in ASCII order.

What an edit may do depends only on the role expected next, one of four
states. So a row is a small table of cheapest edits from state to state, and
rows in sequence multiply their tables, with sums for products and the least
for sums. Runs of equal rows advance by powers of two of their table, which a
worker keeps. Every entry holds its edits beside its cost, so the last product
holds the audit. Long conversations multiply in halves.

Defined results: null texts and roles are empty; rows are taken by turn, null
turns first, then by role and text; a conversation without rows is not in the
result; rows without a conversation form one of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RETAG, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: States: nothing yet, after a system turn, after a user's, after an assistant's.
EMPTY, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The state that a turn by user or assistant leads to.
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Runs whose tables are multiplied one after the other.
STRETCH = 64

#: The cheapest edits from one state to others: {from: {to: (cost, edits)}}.
Edits = dict[int, dict[int, tuple[int, str]]]

_REPAIRED = ("conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
             "messages array<struct<role:string,text:string>>")


def _keeps(state: int, initial: str) -> int | None:
    """The state after a row that keeps its role, if it may stand there."""
    if initial == "s":
        return SYSTEM if state == EMPTY else None
    return NEXT[state] if initial == ROLES[NEXT[state]][0] else None


def _inserted(state: int) -> Iterator[tuple[int, int, str]]:
    """(state, cost, edits) after no, one or two new turns; more are never cheapest."""
    for n in range(3):
        yield state, n * INSERT, "I" * n
        state = NEXT[state]


def _then(first: Edits, second: Edits) -> Edits:
    out: Edits = {}
    for start, reached in first.items():
        best = out[start] = {}
        for middle, (cost, edits) in reached.items():
            for end, (more, others) in second[middle].items():
                if end not in best or cost + more <= best[end][0]:
                    new = cost + more, edits + others
                    best[end] = min(best.get(end, new), new)
    return out


@lru_cache(maxsize=512)
def _run(symbol: str, doublings: int) -> Edits:
    """Of 2 ** doublings equal rows. A symbol is a role's initial and a fault: ``x`` must go, ``t`` is truncated."""
    if doublings:
        half = _run(symbol, doublings - 1)
        return _then(half, half)
    initial, fault = symbol
    out: Edits = {}
    for start in STATES:
        out[start] = {}
        for state, cost, edits in _inserted(start):
            ways = [(state, DELETE, "D")]
            if fault != "x":
                stays = TRUNCATED if fault == "t" else 0
                ways += [(NEXT[state], RETAG + stays, "R"), (_keeps(state, initial), stays, "K")]
            for end, more, edit in ways:
                if end is not None:
                    new = cost + more, edits + edit
                    out[start][end] = min(out[start].get(end, new), new)
    return out


def _product(runs: list[tuple[str, int]], starts: range | tuple[int, ...]) -> Edits:
    if len(runs) > STRETCH:
        half = len(runs) // 2
        return _then(_product(runs[:half], starts), _product(runs[half:], STATES))
    edits: Edits = {s: {s: (0, "")} for s in starts}
    for symbol, n in runs:
        for bit in range(n.bit_length()):
            if n >> bit & 1:
                edits = _then(edits, _run(symbol, bit))
    return edits


def cheapest_edits(symbols: list[str]) -> tuple[int, str]:
    """(cost, audit) of a conversation, given each row's symbol."""
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    ways = []
    for state, (cost, edits) in _product(runs, (EMPTY,))[EMPTY].items():
        ways += [(cost + more, edits + others) for end, more, others in _inserted(state) if end in (EMPTY, ASSISTANT)]
    return min(ways)


def apply_edits(rows: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The messages that an audit makes of (role, text) rows."""
    out, state, left = [], EMPTY, iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        state = SYSTEM if edit == "K" and role[:1] == "s" else NEXT[state]
        out.append({"role": role if edit == "K" else ROLES[state], "text": text})
    return out


def _repaired(rows: list[dict]) -> tuple:
    seen, symbols, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for row in rows:
        said = row["role"], row["text"]
        fault = "blank" if row["blank"] else "duplicate" if said in seen else "truncated" if row["open"] else None
        seen.add(said)
        if fault:
            faults[fault] += 1
        symbols.append("-x" if fault in ("blank", "duplicate") else (said[0][:1] or " ") + ("t" if fault else "-"))
    initials = [row["role"][:1] for row in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest_edits(symbols)
    numbers = {row["turn"] for row in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *faults.values(), illegal, cost, audit, apply_edits([(r["role"], r["text"]) for r in rows], audit)


def repair(turns: DataFrame) -> DataFrame:
    """Each conversation of ``turns`` (conv_id, turn, role, text): its faults, the cheapest edits and the repaired messages.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count rows by their first fault; ``illegal`` counts
    neighbouring rows whose roles can't follow each other.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    rows = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text"))
            .withColumn("last", last))
    row = F.struct("turn", "role", "text", (F.col("last") == "").alias("blank"), (~F.col("last").isin(".", "!", "?")).alias("open"))
    conversations = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("rows"))
    schema = _REPAIRED.format(turns.schema["conv_id"].dataType.simpleString())
    message = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "messages"]
        kinds = [*[pa.int64()] * 6, pa.string(), message]
        for b in batches:
            for at in range(0, b.num_rows, 256):
                part = b.slice(at, 256)
                found = zip(*[_repaired(rows.as_py()) for rows in part.column(1)])
                yield pa.RecordBatch.from_arrays([part.column(0), *[pa.array(list(c), k) for c, k in zip(found, kinds)]], names)

    return conversations.mapInArrow(run, schema)
