"""Chat logs folded into final conversations and rendered for training.

A log is a table of events (conv_id, seq, message, kind, role, text), where
``message`` numbers a conversation's messages:

* ``start``: a message begins, by ``role``, with an empty text
* ``delta``: more text, as it was streamed
* ``edit``: the text so far is replaced
* ``regenerate``: the text so far is thrown away; new deltas follow

Folding keeps, of each message, its last edit or regeneration and the deltas
after it. A conversation is then rendered between control strings. Backslashes
and the control strings' first two characters are escaped inside texts, so
nothing said in a text can open or close a turn, and reading gives back every
text exactly. The loss mask covers what assistants say.

Messages are folded one by one, so a long conversation is not sorted in one
task; only its rendered form is one row. Defined results: a null text is
empty; a null role is an empty one; repeated messages are turns of their own;
deltas without a start have an empty role; events without a conversation form
one of their own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
LOSS_ROLE = "assistant"
_TURN = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*?)" + re.escape(CLOSE) + r"\n", re.S)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\([\\|])", r"\1", text)


def fold(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text) of every message as it stands after all events."""
    resets = F.col("kind").isin("edit", "regenerate", "start")
    says = F.when(F.col("kind").isin("edit", "delta"), F.coalesce("text", F.lit(""))).otherwise("")
    pieces = F.array_sort(F.collect_list(F.struct("seq", says.alias("text"), resets.alias("resets"))))
    folded = events.groupBy("conv_id", "message").agg(
        F.max(F.when(F.col("kind") == "start", F.coalesce("role", F.lit("")))).alias("role"),
        F.max(F.when(resets, F.col("seq"))).alias("last"), pieces.alias("pieces"))
    left = F.filter("pieces", lambda p: F.col("last").isNull() | (p["seq"] >= F.col("last")))
    return folded.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"), F.array_join(F.transform(left, lambda p: p["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_mask) of each conversation; the mask is a list of (start, end) in characters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                parts, mask, at = [], [], 0
                for turn in b.column(1)[i]:
                    role, text = turn["role"].as_py(), escape(turn["text"].as_py())
                    head = f"{OPEN}{quote(role, safe=' ')}\n"
                    if role == LOSS_ROLE:
                        mask.append({"start": at + len(head), "end": at + len(head) + len(text)})
                    parts += [head, text, CLOSE, "\n"]
                    at += len(head) + len(text) + len(CLOSE) + 1
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(i, 1), pa.array(["".join(parts)]), pa.array([mask], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    ["conv_id", "formatted", "loss_mask"])

    turns = F.array_sort(F.collect_list(F.struct("message", "role", "text"))).alias("turns")
    return messages.groupBy("conv_id").agg(turns).mapInArrow(run, "conv_id long, formatted string, loss_mask array<struct<start:long,end:long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a rendered conversation."""
    return [(unquote(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def digests(rendered: DataFrame) -> DataFrame:
    """What can be read back from rendered conversations, as counts and digests for comparison."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for b in batches:
            rows = []
            for text, mask in zip(b.column(1), b.column(2)):
                text = text.as_py()
                turns, loss = read_turns(text), "".join(unescape(text[m["start"]:m["end"]]) for m in mask.as_py())
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, zip(*rows))], names)

    return rendered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
