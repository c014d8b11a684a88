"""Connected components of a large undirected graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpath.llm.tables import staged


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, both ``long``.

    Two nodes are connected exactly if their ``component`` is equal; it names one node of
    the component. Each round moves every node to the neighbour that comes first in a
    hashed order, itself included, and keeps the links between the places that are left.
    The random order shrinks long chains by a constant share, so the rounds grow with the
    logarithm of the size. Nodes are never gathered by component: a hub's links are joined
    to a table that has each node once, which adaptive execution can split.
    """
    order = lambda node: F.struct(F.xxhash64(node).alias("h"), F.col(node).alias("node"))
    moves = []
    rest = staged(links.where("a <> b").select("a", "b").distinct(), "links")
    while not rest.isEmpty():
        both = rest.union(rest.select("b", "a"))
        first = both.groupBy("a").agg(F.min(order("b")).alias("least"))
        move = staged(
            first.select(F.col("a").alias("node"), F.least("least", order("a"))["node"].alias("to")), "moves"
        )
        moves.append(move)
        rest = staged(
            rest.join(move.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(move.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "links",
        )
    if not moves:
        return rest.select(F.col("a").alias("node"), F.col("b").alias("component"))
    label = moves.pop()
    while moves:
        later = label.select(F.col("node").alias("to"), F.col("to").alias("end"))
        label = moves.pop().join(later, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
    return label.select("node", F.col("to").alias("component"))
