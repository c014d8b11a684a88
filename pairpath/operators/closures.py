"""What changes when a vertex of the route network closes.

Only vertices whose chosen route runs through the closed one can be affected: all others keep
a route of the same length. So the routes are searched once in the whole network, and then
only the part of the route tree below each closed vertex is searched again, for all closures
in one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpath.operators.paths import HUBS, routing_edges, shortest_path_state
from pairpath.session import stored


def closure_impact(links: DataFrame, source: str = "HUB1", closed: list[str] | None = None) -> DataFrame:
    """``(closed, node, distance_before, distance_after)`` of vertices that a closure sets back.

    Each of ``closed`` (default: the other hubs) is taken away on its own. A vertex that
    ``source`` no longer reaches has no ``distance_after``; vertices that keep their distance
    have no row, and neither has a closed name that is the source or in no edge.
    """
    names = [c for c in dict.fromkeys(HUBS if closed is None else closed) if c != source]
    state = shortest_path_state(links, source).select("node", "distance", "path")
    through = F.array_intersect("path", F.array(*map(F.lit, names)).cast("array<string>"))
    below = stored(
        state.select("node", F.col("distance").alias("distance_before"), F.explode(through).alias("closed"))
        .where("node <> closed"), "closures")
    # Each closure has vertices of its own, named after both. One start vertex leads to where
    # the affected part is entered from the rest, at the distance that this takes.
    own = lambda node: F.concat(F.length("closed").cast("string"), F.lit(":"), F.col("closed"), F.col(node))
    part = below.select("closed", F.col("node").alias("dst"))
    entering = part.join(routing_edges(links), "dst").where("src <> closed")
    from_part = below.select("closed", F.col("node").alias("src"), F.lit(True).alias("inside"))
    reached = state.select(F.col("node").alias("src"), "distance")
    steps = entering.join(from_part, ["closed", "src"], "left").join(reached, "src")
    graph = stored(steps.select(
        F.when(F.col("inside"), own("src")).otherwise("").alias("src"), own("dst").alias("dst"),
        F.when(F.col("inside"), F.col("weight")).otherwise(F.col("weight") + F.col("distance")).alias("weight"),
    ), "closures")
    again = shortest_path_state(graph, "", with_paths=False).select(
        F.col("node").alias("own"), F.col("distance").alias("distance_after"))
    return (
        below.withColumn("own", own("node")).join(again, "own", "left")
        .where("distance_after IS NULL OR distance_after > distance_before")
        .select("closed", "node", "distance_before", "distance_after")
    )
