"""Connected components of the route network.

Weak components use the alternating large-star / small-star edge rewriting of Kiveris
et al., "Connected Components in MapReduce and Beyond" (SoCC 2014): it converges in
O(log^2 n) rounds, each a handful of joins and aggregations, and never gathers a whole
component into one task. Strong components use forward colouring with backward
reachability (the coloring method for parallel SCC), with trimming of vertices that have
no in- or no out-edge left. Labels are the bytewise least vertex name of a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpath.operators.graph import edges as real_edges, vertices
from pairpath.session import cut_lineage


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Undirected edge set as distinct directed pairs (a, b), both directions, a != b."""
    return (
        pairs.select("a", "b")
        .unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(d: DataFrame) -> DataFrame:
    low = d.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    out = d.join(low, "a").where(F.col("b") > F.col("a")).select(
        F.col("b").alias("a"), F.col("m").alias("b")
    )
    return _both_ways(out)


def _small_star(d: DataFrame) -> DataFrame:
    below = d.where(F.col("b") < F.col("a"))
    low = below.groupBy("a").agg(F.min("b").alias("m"))
    moved = below.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    hub = low.select("a", F.col("m").alias("b"))
    # Every edge is handled at its larger end point, so the two parts cover all edges.
    return _both_ways(moved.unionByName(hub))


def _canonical(d: DataFrame) -> DataFrame:
    return d.where(F.col("a") < F.col("b"))


def weakly_connected_components(links: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Each vertex with its weak component (least member name) and the component size."""
    e = real_edges(links).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    d = cut_lineage(_both_ways(e))
    for _ in range(max_rounds):
        nxt = cut_lineage(_small_star(_large_star(d)))
        old_c, new_c = _canonical(d), _canonical(nxt)
        changed = old_c.exceptAll(new_c).union(new_c.exceptAll(old_c))
        d = nxt
        if changed.isEmpty():
            break
    else:
        raise RuntimeError(f"weak components did not converge in {max_rounds} rounds")
    label = d.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component"))
    labelled = vertices(links).join(label, F.col("node") == F.col("a"), "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )
    return _with_sizes(labelled)


def _with_sizes(labelled: DataFrame) -> DataFrame:
    labelled = cut_lineage(labelled)
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("node", "component", "component_size")


def _propagate_min(colour: DataFrame, e: DataFrame, max_rounds: int) -> DataFrame:
    """Forward min-label propagation to a fixpoint: colour(v) = least vertex reaching v."""
    for _ in range(max_rounds):
        pushed = colour.join(e, colour["node"] == e["src"]).groupBy(
            F.col("dst").alias("node")
        ).agg(F.min("colour").alias("_in"))
        nxt = colour.join(pushed, "node", "left").select(
            "node", F.least(F.col("colour"), F.coalesce(F.col("_in"), F.col("colour"))).alias("colour"),
            (F.col("_in") < F.col("colour")).alias("_changed"),
        )
        nxt = cut_lineage(nxt)
        colour = nxt.drop("_changed")
        if nxt.where("_changed").isEmpty():
            return colour
    raise RuntimeError(f"colouring did not converge in {max_rounds} rounds")


def _backward_reach(colour: DataFrame, e: DataFrame, max_rounds: int) -> DataFrame:
    """Vertices that reach their colour's root inside the same colour class."""
    same = e.join(colour.select(F.col("node").alias("src"), F.col("colour").alias("_cs")), "src") \
        .join(colour.select(F.col("node").alias("dst"), F.col("colour").alias("_cd")), "dst") \
        .where(F.col("_cs") == F.col("_cd")).select("src", "dst")
    same = cut_lineage(same)
    reached = cut_lineage(colour.where(F.col("node") == F.col("colour")).select("node", "colour"))
    partitions = int(e.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frontier = reached
    for _ in range(max_rounds):
        step = frontier.join(same, frontier["node"] == same["dst"]).select(
            F.col("src").alias("node"), "colour"
        ).distinct().join(reached.select("node"), "node", "left_anti")
        step = cut_lineage(step)
        if step.isEmpty():
            return reached
        # A union has the partitions of both sides; without a bound they'd grow every round.
        reached = cut_lineage(reached.unionByName(step).coalesce(partitions))
        frontier = step
    raise RuntimeError(f"backward reachability did not converge in {max_rounds} rounds")


def strongly_connected_components(links: DataFrame, max_rounds: int = 100000) -> DataFrame:
    """Each vertex with its strong component (least member name) and the component size."""
    nodes = cut_lineage(vertices(links))
    e_all = real_edges(links).where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    remaining = nodes
    e = cut_lineage(e_all)
    done = []
    while not remaining.isEmpty():
        # Trim: a vertex with no in-edge or no out-edge left is a component by itself.
        has_out = e.select(F.col("src").alias("node")).distinct()
        has_in = e.select(F.col("dst").alias("node")).distinct()
        core = remaining.join(has_out, "node", "left_semi").join(has_in, "node", "left_semi")
        core = cut_lineage(core)
        trimmed = remaining.join(core, "node", "left_anti").select(
            "node", F.col("node").alias("component")
        )
        done.append(cut_lineage(trimmed))
        if core.isEmpty():
            break
        e = cut_lineage(
            e.join(core.select(F.col("node").alias("src")), "src", "left_semi")
            .join(core.select(F.col("node").alias("dst")), "dst", "left_semi")
        )
        colour = _propagate_min(core.select("node", F.col("node").alias("colour")), e, max_rounds)
        found = _backward_reach(colour, e, max_rounds)
        done.append(found.select("node", F.col("colour").alias("component")))
        remaining = cut_lineage(core.join(found.select("node"), "node", "left_anti"))
        e = cut_lineage(
            e.join(remaining.select(F.col("node").alias("src")), "src", "left_semi")
            .join(remaining.select(F.col("node").alias("dst")), "dst", "left_semi")
        )
    labelled = done[0]
    for part in done[1:]:
        labelled = labelled.unionByName(part)
    return _with_sizes(labelled)
