"""Join texts whose word shingles are alike (Jaccard similarity), with a MinHash LSH forest.

Equal texts are one node from the start, so copies cost nothing further. Each text
gets a label in every tree of the forest: a row of MinHash values. The labels of a
tree, sorted, are its prefix trie; texts that share a prefix stand side by side.
From full labels down, ever shorter prefixes match, until the trees together find
a pair at the similarity threshold with the target recall. Neighbours in a trie that
share at least that prefix are linked, a number of links that grows with the texts
and not with the pairs. All texts that hang together by such links are candidates
of each other, and are verified exactly on their whole shingle sets. Large groups
are verified in pairs of blocks, each a task's work of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.batches import measure, saved
from storelens.llm.words import mix, shingles, words_of


@dataclass(frozen=True)
class Forest:
    trees: int = 24
    label: int = 8  # MinHash values of a label; each takes two bytes
    recall: float = 0.998  # of pairs at the threshold

    def prefix(self, similarity: float) -> int:
        """The longest prefix that still finds pairs of this similarity with the target recall."""
        for length in range(self.label, 1, -1):
            if 1 - (1 - similarity**length) ** self.trees >= self.recall:
                return length
        return 1


def _labels(texts: pa.Array, forest: Forest, size: int) -> list[pa.Array]:
    """The labels of every text, one tree after the other, as bytes; null for texts without words."""
    words = words_of(texts, lower=True)
    runs, first = shingles(words, words.hashes(), size)
    some = np.flatnonzero(np.diff(first) > 0)
    factors = np.random.default_rng(11).integers(0, 1 << 62, forest.trees * forest.label, np.uint64) * np.uint64(2) + np.uint64(1)
    values = np.zeros((len(some), len(factors)), ">u2")
    for i, factor in enumerate(factors):
        with np.errstate(over="ignore"):
            least = np.minimum.reduceat(runs * factor, first[some]) if len(some) else np.zeros(0, np.uint64)
        values[:, i] = (mix(least) >> np.uint64(48)).astype(np.uint16)
    packed = iter(values.reshape(len(some), len(factors)))
    has = np.isin(np.arange(len(texts)), some)
    return [pa.array([next(packed).tobytes() if own else None for own in has], pa.binary())]


def _trie_links(nodes: DataFrame, forest: Forest, least: int) -> DataFrame:
    """Links between neighbours in the sorted tries that share ``least`` values or more."""
    width = 2 * forest.label
    trees = nodes.where("labels is not null").select(
        "node", "labels", F.explode(F.sequence(F.lit(0), F.lit(forest.trees - 1))).alias("tree"))
    labels = trees.select("node", "tree", F.substring("labels", F.col("tree") * width + 1, F.lit(width)).alias("label"))
    spark = nodes.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = labels.repartitionByRange(parts, "tree", "label", "node").sortWithinPartitions("tree", "label", "node")

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within the partition; its first and last row go on as links to themselves, with their prefixes."""
        last = None
        first_row = None
        for batch in batches:
            if not batch.num_rows:
                continue
            node = batch.column(0).to_numpy()
            tree = batch.column(1).to_numpy()
            label = np.frombuffer(b"".join(x[: 2 * least] for x in batch.column(2).to_pylist()), f"S{2 * least}")
            prefix = np.frombuffer(label.tobytes(), np.uint8).reshape(-1, 2 * least)
            if last is not None:
                node, tree = np.r_[last[0], node], np.r_[last[1], tree]
                prefix = np.vstack([last[2], prefix])
            else:
                first_row = (node[0], tree[0], prefix[0].tobytes())
            same = (tree[1:] == tree[:-1]) & (prefix[1:] == prefix[:-1]).all(1) & (node[1:] != node[:-1])
            yield _links(node[1:][same], node[:-1][same])
            last = (node[-1], tree[-1], prefix[-1])
        if last is not None:
            ends = [first_row, (last[0], last[1], last[2].tobytes())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([e[0] for e in ends]), pa.array([e[0] for e in ends]),
                 pa.array([bytes([int(e[1])]) + e[2] for e in ends], pa.binary())], ["a", "b", "border"])

    def _links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.binary())], ["a", "b", "border"])

    links = saved(ordered.mapInArrow(neighbours, "a long, b long, border binary"))
    # Two rows of each partition: those of equal prefix are linked across the borders.
    borders = links.where(F.col("border").isNotNull())
    across = borders.withColumn("b", F.min("a").over(Window.partitionBy("border")))
    return links.where(F.col("border").isNull()).select("a", "b").union(across.select("a", "b")).where("a != b")


def connected(links: DataFrame) -> DataFrame:
    """The least node of each connected component: columns ``node`` and ``root``.

    Every round links the larger neighbours of each node, then the smaller ones, to
    its least neighbour, until all links lead to roots. Rounds grow with the
    logarithm of the size of the components. Neighbours are reduced to their least
    within each task before they are shuffled.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high != low").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        large = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        large = large.distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).where("high != low")
        edges = saved(small.union(least.select("high", F.col("least").alias("low"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        edges.select(F.col("low").alias("node"), F.col("low").alias("root"))).distinct()


def _verified(groups: DataFrame, threshold: float) -> DataFrame:
    """For each job of one or two blocks: every node's links in it, and one node it hangs together with."""

    def verify(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        nodes, blocks = table["node"].to_numpy(), table["block"].to_numpy()
        sets = table["runs"].combine_chunks()
        runs, owner = sets.flatten().to_numpy(), np.repeat(np.arange(len(nodes)), np.diff(sets.offsets.to_numpy()))
        sizes = np.bincount(owner, minlength=len(nodes)).astype(np.float32)
        shared = _intersections(runs, owner, len(nodes))
        alike = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-4
        np.fill_diagonal(alike, False)
        if key[1].as_py() != key[2].as_py():  # pairs within one block have a job of their own
            alike &= blocks[:, None] != blocks[None, :]
        root = np.arange(len(nodes))
        while True:  # the least row within reach
            near = np.where(alike, root[None, :], len(nodes)).min(1, initial=len(nodes))
            new = np.minimum(root, near)
            new = new[new]
            if (new == root).all():
                break
            root = new
        count = alike.sum(1)
        some = count > 0
        return pa.table({"a": nodes[some], "b": nodes[root[some]], "links": count[some].astype(np.int64)})

    return groups.groupBy("root", "one", "two").applyInArrow(verify, "a long, b long, links long")


def _intersections(runs: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The number of shared runs of every two sets; each set holds a run once."""
    different, place, found = np.unique(runs, return_inverse=True, return_counts=True)
    common = found > 1
    column = np.cumsum(common) - 1
    keep = common[place]
    place, owner = column[place[keep]], owner[keep]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    shared = np.zeros((n, n), np.float32)
    width = 4096
    for start in range(0, int(common.sum()), width):
        a, b = np.searchsorted(place, [start, start + width])
        held = np.zeros((n, width), np.float32)
        held[owner[a:b], place[a:b] - start] = 1
        shared += held @ held.T
    single = np.bincount(owner, minlength=n)
    np.fill_diagonal(shared, single)
    return shared


def _classes(rows: DataFrame, threshold: float, words: int, forest: Forest, block: int) -> tuple[DataFrame, DataFrame]:
    """``key`` and ``node`` of every row, and for every node its component's root, links, copies and least key."""
    labels = saved(measure(rows, ["key", "node"], "labels binary", lambda texts, _: _labels(texts, forest, words)))
    nodes = labels.groupBy("node").agg(F.max("labels").alias("labels"))
    groups = saved(connected(_trie_links(nodes, forest, forest.prefix(threshold))))

    size = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    members = groups.join(size, "root").withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int"))
    one_text = rows.select("node", "text").join(members, "node").groupBy("node", "root", "blocks", "block").agg(F.first("text").alias("text"))
    found = measure(one_text, ["node", "root", "blocks", "block"], "runs array<long>", lambda texts, _: _run_sets(texts, words))
    jobs = found.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "root", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "node", "runs")
    verified = saved(_verified(jobs, threshold))

    counts = verified.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    own = labels.groupBy("node").agg(F.min("key").alias("least"), F.count(F.lit(1)).alias("n_copies"))
    own = own.join(connected(verified), "node", "left").join(counts, "node", "left")
    return labels.select("key", "node"), own.select(
        "node", F.coalesce("root", "node").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies", "least")


def _rows(docs: DataFrame, key: str, text: str) -> DataFrame:
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.select(F.col(key).alias("key"), F.xxhash64(body).alias("node"), body.alias("text"))


def join_near_copies(docs: DataFrame, threshold: float = 0.8, words: int = 5, forest: Forest = Forest(),
                     block: int = 256, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The class of every document, and its links to other texts.

    Returns ``key``; ``class_id`` (the least key among the documents that hang
    together by links or equal texts); ``n_links`` (different texts with at least
    ``threshold`` of the ``words``-word shingles in common); ``n_copies`` (documents
    with exactly this text, itself included). Texts of fewer words have one shingle;
    null and empty texts have none and are copies of each other only.
    """
    rows, own = _classes(_rows(docs, key, text), threshold, words, forest, block)
    own = saved(own)
    least = own.groupBy("root").agg(F.min("least").alias("class_id"))
    own = own.join(least, "root").select("node", "class_id", "n_links", "n_copies")
    return rows.join(own, "node").select(F.col("key").alias(key), "class_id", "n_links", "n_copies")


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8, words: int = 5, forest: Forest = Forest(),
                     block: int = 256, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all their columns, but of each class only the one with the least key."""
    _, own = _classes(_rows(docs, key, text), threshold, words, forest, block)
    kept = own.groupBy("root").agg(F.min(F.struct(F.col("least").isNull(), "least", "node")).alias("kept"))
    node, least = (next(n for n in (name + "_" * k for k in range(len(docs.columns) + 1)) if n not in docs.columns) for name in ("node", "least"))
    kept = kept.select(F.col("kept.node").alias(node), F.col("kept.least").alias(least))
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    found = docs.withColumn(node, F.xxhash64(body)).join(saved(kept), node).where(F.col(key).eqNullSafe(F.col(least)))
    return found.dropDuplicates([node]).select(*docs.columns)  # repeated rows stay once


def _run_sets(texts: pa.Array, size: int) -> list[pa.Array]:
    """The distinct shingles of every text."""
    words = words_of(texts, lower=True)
    runs, first = shingles(words, words.hashes(), size)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.r_[True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])][: len(runs)]
    borders = np.searchsorted(owner[new], np.arange(len(texts) + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(borders), pa.array(runs[new].view(np.int64)))]
