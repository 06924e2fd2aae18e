"""Multi-level kit explosion, from the innermost kits outwards.

Kits may contain kits.  A kit is totalled once all kits in it are: its leaves are
those of its components, times their quantities.  So each round holds one row per
(kit, leaf), however many routes lead from one to the other, and the number of rounds
is the deepest nesting.

Kits that contain each other have no innermost one.  Only for these, routes are
followed one by one, each kept as the set of kits it has visited, until they come back
to a visited kit or leave the group; then their totals are known like those of other
kits.  All rounds are checkpointed to the shared folder, so the lineage does not grow
with the depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import checkpoint_root

_LEAF = ["kit_code", "leaf_code"]


def _without_parents(kits: DataFrame, inside: DataFrame) -> DataFrame:
    """``kits`` less those that no other of them contains, directly or through others: the kits on and between cycles."""
    while True:
        edges = inside.join(kits, inside["src"] == kits["node"], "left_semi")
        contained = kits.join(edges.select(F.col("dst").alias("node")), "node", "left_semi").checkpoint()
        if contained.count() == kits.count():
            return contained
        kits = contained


def _routes_out(edges: DataFrame, group: DataFrame) -> DataFrame:
    """Edges from each kit of ``group`` to what its routes reach outside, or to the kit where they meet themselves.

    Routes that visited the same kits in the same number of steps merge into one row.
    """
    group = group.withColumn("inside", F.lit(True))
    own = edges.join(group, edges["src"] == group["node"], "left_semi")
    routes = own.select(F.col("src").alias("kit"), F.col("dst").alias("node"), F.col("w"), F.lit(1).alias("depth"), F.array("src").alias("visited"))
    ends = []
    while True:  # ends by itself: no route visits a kit twice
        routes = routes.join(group, "node", "left").withColumn(
            "cycle", F.coalesce(F.array_contains("visited", F.col("node")), F.lit(False))).checkpoint()
        is_open = F.col("inside").isNotNull() & ~F.col("cycle")
        ends.append(routes.where(~is_open).select(F.col("kit").alias("src"), F.col("node").alias("dst"), "w", "depth", "cycle"))
        routes = routes.where(is_open)
        if routes.isEmpty():
            break
        routes = routes.join(own.select(F.col("src").alias("node"), "dst", F.col("w").alias("more")), "node").select(
            "kit", F.col("dst").alias("node"), (F.col("w") * F.col("more")).alias("w"), (F.col("depth") + 1).alias("depth"),
            F.array_sort(F.concat("visited", F.array("node"))).alias("visited"),
        ).groupBy("kit", "node", "visited").agg(F.sum("w").alias("w"), F.max("depth").alias("depth"))
    found = ends[0]
    for part in ends[1:]:
        found = found.unionByName(part)
    return found


def _totals(edges: DataFrame, totals: DataFrame) -> DataFrame:
    """The leaves of the kits that ``edges`` start from, given the totals of all kits that they lead to."""
    inner = totals.select(F.col("kit_code").alias("dst"), "leaf_code", F.col("qty").alias("inner_qty"), F.col("depth").alias("inner_depth"),
                          F.col("cycle").alias("inner_cycle"))
    ends, through = edges.where("cycle"), edges.where("NOT cycle").join(inner, "dst", "left")
    leaf = F.col("inner_depth").isNull()
    return through.select(
        F.col("src").alias("kit_code"), F.when(leaf, F.col("dst")).otherwise(F.col("leaf_code")).alias("leaf_code"),
        F.when(leaf, F.col("w")).otherwise(F.col("w") * F.col("inner_qty")).alias("qty"),
        (F.col("depth") + F.coalesce("inner_depth", F.lit(0))).alias("depth"), F.coalesce("inner_cycle", F.lit(False)).alias("cycle"),
    ).unionByName(
        ends.select(F.col("src").alias("kit_code"), F.col("dst").alias("leaf_code"), F.col("w").alias("qty"), "depth", "cycle")
    ).groupBy(*_LEAF).agg(F.sum("qty").alias("qty"), F.max("depth").cast("int").alias("depth"), F.bool_or("cycle").alias("cycle")).checkpoint()


def explode_kits(edges: DataFrame) -> DataFrame:
    """Leaves reached from each kit, with total quantity, depth and cycle flag.

    ``edges`` has ``kit_code``, ``component_code`` and ``qty``.  A code is a
    kit when it has edges.  A path stops at a non-kit code, or at a kit that
    is already on the path (a cycle: that code becomes a leaf flagged
    ``cycle``).  ``qty`` sums the product of edge quantities over all paths,
    ``depth`` is the longest path, and the result does not depend on the order
    of the edges.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where(F.col("kit_code").isNotNull()).select(
        F.col("kit_code").alias("src"), F.col("component_code").alias("dst"), F.col("qty").alias("w"), F.lit(1).alias("depth"),
        F.lit(False).alias("cycle")).checkpoint()
    left = edges.select(F.col("src").alias("node")).distinct()
    # Kits in kits: all that decides the order of the rounds.
    nested = edges.select("src", "dst").distinct().join(left, F.col("dst") == left["node"], "left_semi").checkpoint()
    totals = edges.select(F.col("src").alias("kit_code"), F.col("dst").alias("leaf_code"), F.col("w").alias("qty"), "depth", "cycle").limit(0)
    while not left.isEmpty():
        waiting = nested.join(left, nested["dst"] == left["node"], "left_semi").select(F.col("src").alias("node")).distinct()
        ready = left.join(waiting, "node", "left_anti").checkpoint()
        if ready.isEmpty():
            ready = _without_parents(left, nested.join(left, nested["dst"] == left["node"], "left_semi"))
            own = _routes_out(edges, ready)
        else:
            own = edges.join(ready, edges["src"] == ready["node"], "left_semi")
        totals = totals.unionByName(_totals(own, totals))
        left = left.join(ready, "node", "left_anti").checkpoint()
    return totals
