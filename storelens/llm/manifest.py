"""A Merkle manifest of a document table: one root, and a proof for every row.

Every row is a leaf: the SHA-256 of its fields. The leaves of a group (a source)
stand in the order of their keys; runs of ``FANOUT`` neighbours are hashed together,
level by level, until one digest is left, and the groups' digests are joined to one
root in the same way. Whoever keeps the root can later test any single row against
it with the siblings on its way up.

A leaf's place in its group comes from a bitmap index instead of a sort. Each key
sets one bit of a 64-bit word; the words of all tasks are merged with OR, empty words
are not stored, and a directory holds how many rows lie before each word. A key's
place is that number plus the set bits below its own. Nodes are then gathered by
place into arrays of ``FANOUT ** LEVELS`` slots, and one pass over such an array
replaces ``LEVELS`` levels of the tree. No task holds more than one array, however
large a group is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.batches import numbered, saved
from storelens.session import ship_package

FANOUT = 3
LEVELS = 8  # of the tree in one array of slots
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_NO_KEY = -(1 << 62)  # the word of rows without a key; no key has it, and it comes first
_NODE = "tree long, place long, digest string, size long"
_WAY = "tree long, place long, left array<string>, right array<string>, subroot string, root string"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(fields: Sequence[Column]) -> Column:
    """The SHA-256 of the fields, each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    )), 256)


def rows_before(cells: DataFrame, within: Sequence[str], digits: Sequence[str]) -> DataFrame:
    """For each cell, the sum of ``n`` over the cells of the same group with smaller digits.

    ``cells`` has one row for each group and list of digits. One digit is ordered at a
    time, among the values that follow the same earlier digits, so no task orders a
    whole group.
    """
    found = cells.withColumn("before", F.lit(0).cast("long"))
    for depth, digit in enumerate(digits):
        fixed = [*within, *digits[:depth]]
        earlier = Window.partitionBy(*fixed).orderBy(digit).rowsBetween(Window.unboundedPreceding, -1)
        level = cells.groupBy(*fixed, digit).agg(F.sum("n").alias("_n"))
        level = level.select(*fixed, digit, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
        found = found.join(level, [*fixed, digit]).withColumn("before", F.col("before") + F.col("_before")).drop("_before")
    return found


def key_places(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``place`` of each in its ``tree``, from 0, ordered by ``key``.

    ``rows`` must come straight from ``saved`` and have ``tree``, ``key`` and ``leaf``.
    Rows without a key come first. Rows with the same key are ordered by their leaf.
    """
    rows = rows.withColumns({
        "word": F.coalesce(F.shiftright("key", 6), F.lit(_NO_KEY)),
        "bit": F.coalesce(F.col("key").bitwiseAND(63), F.lit(0)).cast("int"),
    })
    words = rows.groupBy("tree", "word").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("bits"), F.count(F.lit(1)).alias("n"))
    cells = words.withColumns({
        "high": F.shiftright("word", 38), "middle": F.shiftright("word", 19).bitwiseAND((1 << 19) - 1),
        "low": F.col("word").bitwiseAND((1 << 19) - 1),
    })
    directory = saved(rows_before(saved(cells), ["tree"], ["high", "middle", "low"]).select("tree", "word", "bits", "n", "before"))
    below = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("bit")))
    repeats = F.col("n") > F.bit_count("bits")
    placed = rows.join(directory, ["tree", "word"])
    columns = [c for c in rows.columns if c not in ("word", "bit")]
    single = placed.filter(~repeats).select(
        *columns, (F.col("before") + F.bit_count(F.col("bits").bitwiseAND(below))).alias("place"))
    if directory.filter(repeats).isEmpty():
        return single
    # Words in which a key repeats: order their rows by bit, then by leaf, then number equal rows.
    repeated = saved(placed.filter(repeats).select(*columns, "word", "bit", "before").withColumn("start", F.substring("leaf", 1, 4)))
    copies = repeated.groupBy("tree", "word", "bit", "start", "leaf").agg(F.count(F.lit(1)).alias("n"))
    earlier = rows_before(copies, ["tree", "word"], ["bit", "start", "leaf"]).select("leaf", F.col("before").alias("_earlier"))
    return single.unionByName(
        numbered(repeated, "leaf", ["key"], "copy").join(earlier, "leaf")
        .select(*columns, (F.col("before") + F.col("_earlier") + F.col("copy")).alias("place")))


def _levels(slots: list[str], whole: bool, levels: int) -> list[list[str]]:
    """The digests of an array of slots and of the levels above: ``levels`` of them, or up to
    one digest if the array holds the ``whole`` tree."""
    tree = [slots]
    while len(tree[-1]) > 1 if whole else len(tree) <= levels:
        nodes = tree[-1]
        tree.append([_digest("".join(nodes[i : i + FANOUT])) for i in range(0, len(nodes), FANOUT)])
    return tree


def _slots(nodes: pa.Table, levels: int) -> tuple[list[int], list[list[str]]]:
    """The slot of each node of an array, and the levels from the array upwards."""
    places, size, width = nodes["place"].to_pylist(), nodes["size"][0].as_py(), FANOUT ** levels
    slots = [""] * min(width, size - places[0] // width * width)
    at = [place % width for place in places]
    for slot, digest in zip(at, nodes["digest"].to_pylist()):
        slots[slot] = digest
    return at, _levels(slots, size <= width, levels)


def _rise(nodes: DataFrame, levels: int) -> DataFrame:
    """One node for each array of slots."""
    width = FANOUT ** levels

    def top(group: pa.Table) -> pa.Table:
        _, tree = _slots(group, levels)
        return pa.table({
            "tree": group["tree"].slice(0, 1), "place": [group["place"][0].as_py() // width], "digest": tree[-1],
            "size": [-(-group["size"][0].as_py() // width)],
        })

    return nodes.select("tree", "place", "digest", "size", F.floor(F.col("place") / width).alias("block")) \
        .groupBy("tree", "block").applyInArrow(top, _NODE)


def _tops(nodes: DataFrame, largest: int, levels: int) -> list[DataFrame]:
    """The nodes, then the nodes that are left after each pass, until every tree has one."""
    passes = [nodes]
    while largest > 1 or len(passes) == 1:
        passes.append(saved(_rise(passes[-1], levels)))
        largest = -(-largest // FANOUT ** levels)
    return passes


def _ways(tree: list[list[str]], slot: int) -> tuple[list[str], list[str]]:
    """What stands left and right of a slot's ancestors in their runs, upwards."""
    left, right = [], []
    for nodes in tree[:-1]:
        first = slot - slot % FANOUT
        left.append("".join(nodes[first:slot]))
        right.append("".join(nodes[slot + 1 : first + FANOUT]))
        slot //= FANOUT
    return left, right


def _descend(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """The way from each node up to the root, given that of the node above its array."""

    def extend(group: pa.Table, parent: pa.Table) -> pa.Table:
        at, tree = _slots(group, levels)
        up_left, up_right = parent["left"][0].as_py(), parent["right"][0].as_py()
        ways = [_ways(tree, slot) for slot in at]
        return pa.table({
            "tree": group["tree"], "place": group["place"],
            "left": pa.array([left + up_left for left, _ in ways], pa.list_(pa.string())),
            "right": pa.array([right + up_right for _, right in ways], pa.list_(pa.string())),
            "subroot": pa.repeat(parent["subroot"][0], len(at)), "root": pa.repeat(parent["root"][0], len(at)),
        })

    return _cogroup(nodes.select("tree", "place", "digest", "size"), above, levels).applyInArrow(extend, _WAY)


def _cogroup(nodes: DataFrame, above: DataFrame, levels: int):
    blocks = nodes.withColumn("block", F.floor(F.col("place") / FANOUT ** levels)).groupBy("tree", "block")
    return blocks.cogroup(above.withColumn("block", F.col("place")).groupBy("tree", "block"))


def _proofs(leaves: DataFrame, above: DataFrame, levels: int, key_type: str) -> DataFrame:
    """Digest of the siblings of every leaf, and the root that its received row leads to."""

    def prove(group: pa.Table, parent: pa.Table) -> pa.Table:
        at, tree = _slots(group, levels)
        up = list(zip(parent["left"][0].as_py(), parent["right"][0].as_py()))
        up_text = "".join(left + right for left, right in up)
        proofs, folded = [], []
        for slot, digest, received in zip(at, group["digest"].to_pylist(), group["received"].to_pylist()):
            way = list(zip(*_ways(tree, slot)))
            proofs.append(_digest("".join(left + right for left, right in way) + up_text))
            digest = received or digest
            for left, right in way + up:
                digest = _digest(left + digest + right)
            folded.append(digest)
        return pa.table({
            "key": group["key"], "leaf": group["digest"], "subroot": pa.repeat(parent["subroot"][0], len(at)),
            "root": pa.repeat(parent["root"][0], len(at)), "proof_sha256": proofs, "folded_root": folded,
        })

    out = f"key {key_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return _cogroup(leaves, above, levels).applyInArrow(prove, out)


def build_manifest(docs: DataFrame, received: Mapping[str, Column] | None = None, key: str = "doc_id",
                   group: str = "source", fields: Sequence[str] = FIELDS, levels: int = LEVELS) -> DataFrame:
    """The manifest of ``docs``, and the test of the rows as they were ``received``.

    ``key`` must be an integer column. ``received`` gives, for some of the ``fields``,
    the values that are now found (by default the same ones). One row for each row of
    ``docs``: ``key``, ``leaf``, ``subroot`` (of its group), ``root``, ``proof_sha256``
    (digest of all siblings from the leaf to the root, each level from left to right),
    ``folded_root`` (what the received row and the siblings lead to) and ``verified``.

    Groups are ordered by name, a null group first. Rows without a key come first in
    their group; rows with the same key are ordered by their leaf, so repeated rows
    have places of their own. An empty table gives an empty manifest. Columns other
    than the named ones play no part.
    """
    ship_package(docs.sparkSession)
    received = received or {}
    leaf = leaf_digest([F.col(name) for name in fields])
    found = leaf_digest([received.get(name, F.col(name)) for name in fields])
    rows = saved(docs.select(F.col(key).alias("key"), F.col(group).alias("group"), leaf.alias("leaf"), found.alias("received")))
    key_type = rows.schema["key"].dataType.simpleString()

    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    trees = numbered(saved(sizes.withColumn("all", F.lit(0)).orderBy("group")), "all", ["group"], "tree")
    trees = saved(trees.select(F.col("group").alias("name"), "size", F.col("tree").cast("long").alias("tree")))
    count, largest = trees.agg(F.count(F.lit(1)), F.max("size")).first()
    rows = saved(rows.join(trees, F.col("group").eqNullSafe(F.col("name"))).select("tree", "size", "key", "leaf", "received"))
    leaves = saved(key_places(rows).withColumnRenamed("leaf", "digest"))

    groups = _tops(leaves, largest or 0, levels)
    subroots = groups[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "digest", F.lit(count).alias("size"))
    table = _tops(subroots, count, levels)
    none = F.array().cast("array<string>")
    way = table[-1].select("tree", "place", none.alias("left"), none.alias("right"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(table[:-1]):
        way = _descend(nodes, way, levels)
    way = way.drop("tree", "subroot").join(groups[-1].select("tree", F.col("digest").alias("subroot")), F.col("place") == F.col("tree"))
    way = way.select("tree", F.lit(0).cast("long").alias("place"), "left", "right", "subroot", "root")
    for nodes in reversed(groups[1:-1]):
        way = _descend(nodes, way, levels)
    return _proofs(leaves, way, levels, key_type).withColumnRenamed("key", key) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
