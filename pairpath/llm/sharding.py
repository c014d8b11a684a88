"""Placing rows on shards by weighted draws down a tree of regions, racks and shards.

At each level every child draws a number from a hash of the row's id and its own name,
scaled by its weight, and the best draw wins. A child's draws don't depend on its siblings,
so when weights change, rows move only between the subtrees whose weights changed; a new
region takes rows from everywhere and nothing else moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairpath.llm.tables import broadcast_if_small, staged, text_of

RACK_SHARDS = 4
REGION_RACKS = 2

# A tree: for each inner node its children with their weights; shards are named by number.
Tree = dict[str, dict[str, float]]


def tree_of(shards: int) -> Tree:
    """Shards of weight one, four to a rack and two racks to a region, filled in order."""
    tree: Tree = {"root": {}}
    for shard in range(shards):
        rack = shard // RACK_SHARDS
        path = ["root", f"region {rack // REGION_RACKS}", f"rack {rack}", str(shard)]
        for parent, child in zip(path, path[1:]):
            tree.setdefault(parent, {}).setdefault(child, 0.0)
            tree[parent][child] += 1.0
    return tree


def _depth(tree: Tree, node: str = "root") -> int:
    return 1 + max(_depth(tree, c) for c in tree[node]) if node in tree else 0


def shard_of(key: str, tree: Tree) -> Column:
    """The shard, as ``int``, that the column ``key`` descends to; null is a key like any other."""
    children = F.create_map(*[
        x for node, below in tree.items()
        for x in (F.lit(node), F.array(*[F.struct(F.lit(c).alias("name"), F.lit(float(w)).alias("weight")) for c, w in below.items()]))
    ])

    def draw(child: Column) -> Column:
        # Exponential draws: the chance to be least is in proportion to the weight.
        share = (F.shiftrightunsigned(F.xxhash64(F.col(key), child["name"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(share) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit("root")
    for _ in range(_depth(tree)):
        node = F.coalesce(F.array_min(F.transform(F.try_element_at(children, node), draw))["name"], node)
    return node.cast("int")


def place(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """Every row of ``docs(doc_id, text)`` with its shard and a gapless position there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``,
    ``shard``, ``slot`` and ``grown_shard``, the shard under the tree ``grown``. Null texts
    count as empty. Rows that share an id share a shard. Positions are counted per shard and
    scanned part, then shifted by the counts of earlier parts, so no task sees a whole shard.
    """
    text = text_of("text").cast("binary")
    rows = staged(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.monotonically_increasing_id().alias("row"),
        ).withColumns({"shard": shard_of("doc_id", tree), "grown_shard": shard_of("doc_id", grown)}),
        "placed-rows",
    ).withColumn("part", F.shiftright("row", 33))
    counts = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.expr("sum(n) OVER (PARTITION BY shard ORDER BY part) - n")
    starts = broadcast_if_small(staged(counts.select("shard", "part", before.alias("start")), "shard-starts"))
    place_in_part = F.expr("row_number() OVER (PARTITION BY shard, part ORDER BY row) - 1")
    return rows.withColumn("at", place_in_part).join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("at")).alias("slot"), "grown_shard"
    )
