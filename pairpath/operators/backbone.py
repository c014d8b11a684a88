"""The cheapest backbone of the route network: a minimum spanning forest, by Borůvka's rounds.

Links are ranked by weight and then by their ends, so no two are equal and the forest is
unique. In each round every component picks its least link to another component; all these
links belong to the forest, and the components they connect become one. Links are then
renamed to the components they join, of which only the least between each two is kept. The
number of components at least halves each time, and no component is ever gathered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpath.operators.graph import edges
from pairpath.session import stored


def undirected_links(links: DataFrame) -> DataFrame:
    """``(node_1, node_2, weight)``: each linked pair once, with the least weight either way."""
    return (
        edges(links).where("src <> dst")
        .groupBy(F.least("src", "dst").alias("node_1"), F.greatest("src", "dst").alias("node_2"))
        .agg(F.min("weight").alias("weight"))
    )


def _roots(chosen: DataFrame) -> DataFrame:
    """``(part, root)`` for each component, given which one it has ``chosen(part, to)``.

    Choices lead to exactly one pair of components that chose each other; the lesser of them is
    the root. Following them makes each step four times as long as the one before.
    """
    back = chosen.select(F.col("part").alias("to"), F.col("to").alias("back"))
    mutual = (F.col("back") == F.col("part")) & (F.col("part") < F.col("to"))
    root = F.when(mutual, F.col("part")).otherwise(F.col("to"))
    step = stored(chosen.join(back, "to").select("part", root.alias("root")), "backbone-steps")
    while True:
        onward = lambda name: step.select(F.col("part").alias("root"), F.col("root").alias(name))
        twice = step.join(onward("second"), "root").select("part", F.col("second").alias("root"))
        fourth = twice.join(onward("third"), "root").select("part", F.col("third").alias("root"), (F.col("third") != F.col("root")).alias("moved"))
        step = stored(fourth, "backbone-steps")
        if step.where("moved").isEmpty():
            return step.drop("moved")


def cheapest_backbone(links: DataFrame) -> DataFrame:
    """``(node_1, node_2, weight)``: the links of the minimum spanning forest."""
    rank = F.struct("weight", "node_1", "node_2").alias("link")
    rest = stored(undirected_links(links).select(F.col("node_1").alias("a"), F.col("node_2").alias("b"), rank), "backbone")
    picked = []
    while not rest.isEmpty():
        ends = rest.select(F.col("a").alias("part"), F.col("b").alias("to"), "link").unionByName(
            rest.select(F.col("b").alias("part"), F.col("a").alias("to"), "link"))
        chosen = stored(ends.groupBy("part").agg(F.min(F.struct("link", "to")).alias("best")).select("part", "best.*"), "backbone")
        picked.append(chosen.select("link.*").distinct())
        roots = _roots(chosen.select("part", "to"))
        named = lambda end: roots.select(F.col("part").alias(end), F.col("root").alias(f"{end}_root"))
        rest = stored(
            rest.join(named("a"), "a").join(named("b"), "b").where("a_root <> b_root")
            .groupBy(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
            .agg(F.min("link").alias("link")), "backbone")
    if not picked:
        return undirected_links(links)
    return reduce(DataFrame.unionByName, picked).select("node_1", "node_2", "weight")
