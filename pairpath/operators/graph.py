"""The route network as DataFrames: validated edges, vertices, adjacency and edge reports.

A ``links`` row (src, dst, weight) with a NULL weight only declares its two vertices and
is not an edge. Vertex names are exact strings. Weights are 64-bit; a weight below 1
fails the job, because every route computation assumes positive weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checked_links(links: DataFrame) -> DataFrame:
    """(src, dst, weight bigint) for every row, failing the job on a weight below 1."""
    w = F.col("weight").cast("bigint")
    bad = F.raise_error(
        F.concat(F.lit("edge weight below 1: "), F.col("src"), F.lit(" -> "), F.col("dst"),
                 F.lit(" = "), w.cast("string"))
    )
    return links.select(
        F.col("src").cast("string").alias("src"),
        F.col("dst").cast("string").alias("dst"),
        w.alias("weight"),
    ).where(F.when(F.col("weight") < 1, bad).otherwise(F.lit(True)))


def edges(links: DataFrame) -> DataFrame:
    """Real edges only: rows with a weight, parallel edges and self-loops kept."""
    return checked_links(links).where(F.col("weight").isNotNull())


def vertices(links: DataFrame) -> DataFrame:
    """Distinct vertex names appearing as src or dst, declarations included."""
    return checked_links(links).select(
        F.explode(F.array("src", "dst")).alias("node")
    ).distinct()


def graph_vertices(links: DataFrame) -> DataFrame:
    """Each distinct vertex with ``degree_rows``: rows naming it (a self-loop row once)."""
    return links.select(
        F.explode(F.array_distinct(F.array("src", "dst"))).alias("node")
    ).groupBy("node").agg(F.count(F.lit(1)).alias("degree_rows"))


def adjacency_lists(links: DataFrame) -> DataFrame:
    """One row per vertex: ``neighbors`` = its out-edges as (dst, weight), sorted by dst
    then weight, repeats and self-loops kept; empty for a vertex without out-edges."""
    out = edges(links).groupBy("src").agg(
        F.sort_array(F.collect_list(F.struct("dst", "weight"))).alias("neighbors")
    )
    empty = F.array().cast("array<struct<dst:string,weight:bigint>>")
    return vertices(links).join(out, F.col("node") == F.col("src"), "left").select(
        "node", F.coalesce(F.col("neighbors"), empty).alias("neighbors")
    )


def cheapest_edges(links: DataFrame) -> DataFrame:
    """One edge per ordered (src, dst): the least weight and the number of rows behind it.

    Any weight is accepted, also below 1; rows without one declare vertices and don't count.
    """
    return links.where(F.col("weight").isNotNull()).groupBy("src", "dst").agg(
        F.min("weight").alias("weight"), F.count(F.lit(1)).alias("copies")
    )


def vertex_degrees(links: DataFrame) -> DataFrame:
    """Out- and in-edge counts (repeats counted) and distinct out- and in-neighbours."""
    e = edges(links)
    per_pair = e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    out = per_pair.groupBy(F.col("src").alias("node")).agg(
        F.sum("n").alias("out_edges"), F.count(F.lit(1)).alias("out_neighbors")
    )
    inc = per_pair.groupBy(F.col("dst").alias("node")).agg(
        F.sum("n").alias("in_edges"), F.count(F.lit(1)).alias("in_neighbors")
    )
    zero = F.lit(0).cast("bigint")
    return vertices(links).join(out, "node", "left").join(inc, "node", "left").select(
        "node",
        F.coalesce(F.col("out_edges").cast("bigint"), zero).alias("out_edges"),
        F.coalesce(F.col("in_edges").cast("bigint"), zero).alias("in_edges"),
        F.coalesce(F.col("out_neighbors"), zero).alias("out_neighbors"),
        F.coalesce(F.col("in_neighbors"), zero).alias("in_neighbors"),
    )


def edge_quality_report(links: DataFrame) -> DataFrame:
    """Six defect counts over all rows: declaration, self_loop, repeat, parallel,
    below_one, over_int."""
    w = F.col("weight")
    distinct_rows = links.groupBy("src", "dst", "weight").agg(F.count(F.lit(1)).alias("n"))
    per_pair = distinct_rows.groupBy("src", "dst").agg(
        F.sum(F.when(w.isNull(), F.col("n")).otherwise(0)).alias("declaration"),
        F.sum(F.when((F.col("src") == F.col("dst")) & w.isNotNull(), F.col("n")).otherwise(0)).alias("self_loop"),
        F.sum(F.col("n") - 1).alias("repeat"),
        F.when(F.count(w) >= 2, 1).otherwise(0).alias("parallel"),
        F.sum(F.when(w < 1, F.col("n")).otherwise(0)).alias("below_one"),
        F.sum(F.when(w > 2147483647, F.col("n")).otherwise(0)).alias("over_int"),
    )
    kinds = ["declaration", "self_loop", "repeat", "parallel", "below_one", "over_int"]
    totals = per_pair.agg(*[F.sum(k).cast("bigint").alias(k) for k in kinds])
    stack = "stack({}, {}) as (kind, rows)".format(
        len(kinds), ", ".join(f"'{k}', {k}" for k in kinds)
    )
    return totals.selectExpr(stack).select(
        "kind", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
