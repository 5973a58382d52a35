"""A Merkle tree over a table's rows, with a proof for every row.

Rows are leaves, in groups, in the order of their ids. Two neighbours at a time
are hashed together until a group has one node; the groups' nodes give the root
in the same way. The hashes beside a leaf's way to the root prove that the row
is in the table, unchanged.

No task sorts a group. Ids become bitmaps, one for each 32,768 ids that a group
holds some of, merged from what each task has seen. A directory says how many
of a group's ids come before each 256 of them. An id's rank is that number
plus the bits set before its own, and gives the leaf its block and slot in the
tree. Blocks of 256 slots shrink to one node each, blocks of such nodes follow,
and the proofs go back down the same way.

Defined results: of rows that share an id within a group, the one with the least
leaf counts; rows without an id are left out; a null group is one of its own and
comes first; an empty table has an empty manifest. The groups' number must fit
one task; their sizes need not.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.storage import stored

#: Levels of the tree that one block of nodes spans.
LEVELS = 8
_BITMAP, _SLICE = 15, 8  # bits of an id within a bitmap, and within a directory entry's part of it
_PROOF = "array<struct<left:string,right:string>>"
_STEPS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(*columns: str) -> Column:
    """SHA-256 of columns' values, each as its length in bytes, a colon and the value, or ``-`` if null."""
    value = [F.col(c).cast("string") for c in columns]
    framed = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in value]
    return F.sha2(F.concat(*framed).cast("binary"), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf gives with a proof's hashes."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]).cast("binary"), 256))


def _parent(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _levels(nodes: list[str], height: int) -> list[list[str]]:
    """The nodes of each level, up to ``height`` above the given ones."""
    out = [nodes]
    for _ in range(height):
        out.append([_parent(out[-1][i:i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def _proof(levels: list[list[str]], slot: int) -> list[dict[str, str]]:
    steps = []
    for nodes in levels[:-1]:
        other = slot ^ 1
        beside = nodes[other] if other < len(nodes) else ""
        steps.append({"left": beside if slot & 1 else "", "right": "" if slot & 1 else beside})
        slot >>= 1
    return steps


def _height(nodes: int) -> int:
    """Levels from ``nodes`` nodes to one."""
    return (nodes - 1).bit_length()


def _bitmaps(ids: DataFrame) -> DataFrame:
    """(grp, map, bits, n, rows): the ids of each group, and how many of them and of its rows there are."""
    position = F.col("id").bitwiseAND((1 << _BITMAP) - 1)
    maps = ids.groupBy("grp", F.shiftright("id", _BITMAP).alias("map")).agg(F.bitmap_construct_agg(position).alias("bits"), F.count("*").alias("rows"))
    return stored(maps.withColumn("n", F.bitmap_count("bits")), "manifest-ids")


def _directory(bits: DataFrame) -> DataFrame:
    """(grp, part, before, bits, size): of each 256 ids, those present, the number of smaller ones in the group, and the group's size."""
    bits = bits.withColumn("far", F.shiftright("map", _BITMAP))
    far = bits.groupBy("grp", "far").agg(F.sum("n").alias("n"))
    ahead = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    far = far.select("grp", "far", F.coalesce(F.sum("n").over(ahead("grp", "far")), F.lit(0)).alias("base"), F.sum("n").over(Window.partitionBy("grp")).alias("size"))
    near = F.coalesce(F.sum("n").over(ahead("grp", "far", "map")), F.lit(0))
    width = 1 << (_SLICE - 3)
    part = (bits.withColumn("near", near).join(far, ["grp", "far"])
            .withColumn("i", F.explode(F.sequence(F.lit(0), F.lit((1 << (_BITMAP - _SLICE)) - 1)))))
    return (part.select("grp", (F.shiftleft("map", _BITMAP - _SLICE) + F.col("i")).alias("part"), "size",
                        (F.col("base") + F.col("near") + F.bitmap_count(F.substring("bits", F.lit(1), F.col("i") * width))).alias("before"),
                        F.substring("bits", F.col("i") * width + 1, F.lit(width)).alias("bits"))
            .filter(F.bitmap_count("bits") > 0))


def _ranked(leaves: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """(grp, rank, size, id, digest): leaves with their places among their group's."""
    at = F.col("id").bitwiseAND((1 << _SLICE) - 1).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    below = F.bit_count(byte.bitwiseAND(F.expr("shiftleft(1, cast(id & 7 AS int)) - 1")))
    rank = F.col("before") + F.bitmap_count(F.substring("bits", F.lit(1), F.floor(at / 8).cast("int"))) + below
    return (leaves.withColumn("part", F.shiftright("id", _SLICE)).join(_directory(bitmaps), ["grp", "part"])
            .select("grp", rank.alias("rank"), "size", "id", "digest"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes in blocks of 256 slots: (grp, block, size, slots), ``size`` being the number of nodes in the group."""
    slot = F.struct(F.col("rank").bitwiseAND((1 << LEVELS) - 1).alias("slot"), "id", "digest")
    return nodes.groupBy("grp", F.shiftright("rank", LEVELS).alias("block")).agg(F.first("size").alias("size"), F.collect_list(slot).alias("slots"))


def _placed(slots: list[dict], size: int) -> tuple[list[dict], list[list[str]]]:
    """A block's slots in their places, and its part of the tree."""
    held: list = [None] * len(slots)
    for s in slots:
        held[s["slot"]] = s
    return held, _levels([s["digest"] for s in held], min(LEVELS, _height(size)))


def _reduced(blocks: DataFrame) -> DataFrame:
    """The node that each block comes to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            tops = [_placed(slots.as_py(), size.as_py())[1][-1][0] for size, slots in zip(b.column(2), b.column(3))]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), b.column(2), pa.array(tops, pa.string())], ["grp", "rank", "size", "digest"])

    return (blocks.mapInArrow(run, "grp string, rank long, size long, digest string")
            .select("grp", "rank", F.ceil(F.col("size") / (1 << LEVELS)).alias("size"), F.lit(None).cast("long").alias("id"), "digest"))


def _proven(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """(grp, rank, id, digest, proof) of every slot; ``above`` holds the proofs of the blocks' own nodes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for group, block, size, slots, proof in zip(*b.columns):
                held, levels = _placed(slots.as_py(), size.as_py())
                first, rest = block.as_py() << LEVELS, proof.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([group.as_py()] * len(held), pa.string()), pa.array(range(first, first + len(held)), pa.int64()), pa.array([s["id"] for s in held], pa.int64()),
                     pa.array(levels[0], pa.string()), pa.array([_proof(levels, i) + rest for i in range(len(held))], _STEPS)], ["grp", "rank", "id", "digest", "proof"])

    rows = blocks.join(above.select("grp", F.col("rank").alias("block"), "proof"), ["grp", "block"]).select("grp", "block", "size", "slots", "proof")
    return rows.mapInArrow(run, f"grp string, rank long, id long, digest string, proof {_PROOF}")


def build_manifest(rows: DataFrame, digest: Column, id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """(id, leaf, subroot, root, proof) of every row. ``digest`` makes a row's leaf; a proof's steps lead from the leaf to the root."""
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))  # sorts null first
    leaves = rows.select(group.alias("grp"), F.col(id_col).cast("long").alias("id"), digest.alias("digest")).filter("id IS NOT NULL")
    bitmaps = _bitmaps(leaves.select("grp", "id"))
    if not bitmaps.filter("rows > n").isEmpty():
        leaves = leaves.groupBy("grp", "id").agg(F.min("digest").alias("digest"))
    levels = [stored(_blocks(_ranked(leaves, bitmaps)), "manifest-leaves")]
    largest = levels[0].agg(F.max("size")).first()[0] or 0
    while largest > 1 << LEVELS:
        levels.append(stored(_blocks(_reduced(levels[-1])), "manifest-nodes"))
        largest = -(-largest >> LEVELS)
    tops = _reduced(levels[-1]).select("grp", "digest").toPandas().sort_values("grp", key=lambda c: c.str.encode("utf-8"))
    subroots = tops.digest.tolist()
    tree = _levels(subroots, _height(len(subroots))) if subroots else [[""]]
    ends = [(g, 0, s, tree[-1][0], _proof(tree, i)) for i, (g, s) in enumerate(zip(tops.grp, subroots))]
    groups = rows.sparkSession.createDataFrame(ends, f"grp string, rank long, subroot string, root string, proof {_PROOF}")
    above = groups
    for blocks in reversed(levels):
        above = _proven(blocks, above)
    return above.join(F.broadcast(groups.select("grp", "subroot", "root")), "grp").select(F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "proof")
