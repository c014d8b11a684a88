"""Near-duplicates by the overlap of their word shingles, found with an LSH forest.

A text's signature is a row of minimum hashes of its shingles; two signatures agree in each
place with a probability equal to the Jaccard similarity of the texts. The forest holds every
signature in several orders, each beginning with other places. In each order, texts whose
signatures share the longest prefixes are neighbours and thus candidates. A region of the
order, all signatures with one prefix, starts out four places deep and gets deeper, with more
orders, only where it is crowded. Texts that crowd a region even at the greatest depth nearly
all agree; they are cut into parts, each of which is compared with the first one as well. This
mostly leaves one cluster. The texts outside the region's largest one are then compared with all.

1. Equal shingle sets are one set, and equal signatures are linked at once.
2. In each region signatures that agree well enough for the wanted similarity, with a wide
   margin for chance, are linked. Connected by such links, texts form loose clusters; most
   texts are in none.
3. Within each loose cluster the full sets are compared, and only sets that are similar enough
   stay linked. Large clusters are cut into slices, of which every two are compared apart.

A link is missed only if both texts end up in different clusters. At a similarity of exactly
0.8, the 24 orders of the first depth separate two texts with a probability of 3 in a million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from hashlib import md5
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pairpath.llm.components import components
from pairpath.llm.tables import broadcast_if_small, slices, staged, text_of

PLACES = 96

# Depths of a region, tried in turn while it is crowded, which means more signatures than this.
DEPTHS = (4, 6, 9, 13)
CROWDED = 1024

# Chance that texts of similarity 0.8 share no region at a depth, which sets the orders' number.
MISSED = 3e-6

# Bytes of shingle sets in a slice; clusters of more than two slices are cut.
SLICE_BYTES = 24 << 20

_FACTORS = np.random.default_rng(11).integers(0, 2**63, PLACES, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def shingles(text: bytes, width: int) -> np.ndarray:
    """The distinct word shingles of a UTF-8 text as sorted 64-bit hashes.

    A-Z count as a-z, and words end at ASCII white space. Fewer than ``width`` words are one
    shingle, no words none.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    line = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    ends = starts[min(width, len(words)):]
    return np.unique(np.array([xxh64_intdigest(line[a:b - 1]) for a, b in zip(starts, ends)], np.uint64))


def signature(hashes: np.ndarray) -> bytes:
    """Which shingle comes first in each of ``PLACES`` random orders, in 16 bits each."""
    least = np.full(PLACES, 2**64 - 1, np.uint64)
    for start in range(0, len(hashes), 1024):
        least = np.minimum(least, (hashes[start:start + 1024, None] * _FACTORS).min(axis=0))
    return least.astype("<u2").tobytes()


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bytes"):
            sizes, digests, signatures = [], [], []
            for text in batch.column("bytes").to_pylist():
                hashes = shingles(text, width)
                sizes.append(len(hashes))
                digests.append(md5(hashes.tobytes()).digest())
                signatures.append(signature(hashes))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
                names=["doc_id", "text_hash", "size", "digest", "signature"],
            )
    return run


def _agreeing(percent: int) -> int:
    """Places in which sets of the wanted similarity agree, less five standard deviations."""
    share = percent / 100
    return math.floor(PLACES * share - 5 * math.sqrt(PLACES * share * (1 - share)))


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key of a sorted partition; one group is held at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        columns = [batch.column(k).to_pylist() for k in keys]
        start = 0
        for i, key in enumerate(zip(*columns)):
            if key != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], i, key
        if batch.num_rows > start:
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _spread(n: int, near) -> Iterator[tuple[int, np.ndarray]]:
    """Search ``n`` members from seeds: each with the members it reaches first.

    ``near(x, pool)`` tells which of ``pool`` are linked to ``x``. Members leave the pool once
    they are reached, so a dense group takes few passes over it.
    """
    pool = np.arange(n)
    while len(pool) > 1:
        front, pool = [pool[0]], pool[1:]
        while front and len(pool):
            x = front.pop()
            hit = near(x, pool)
            if hit.any():
                yield x, pool[hit]
                front.extend(pool[hit])
                pool = pool[~hit]


def _link_batch(nodes: np.ndarray, found: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    a = [np.full(len(y), nodes[x]) for x, y in found]
    b = [nodes[y] for _, y in found]
    none = np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([none, *v])) for v in (a, b)], names=["a", "b"])


def _signatures(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["signature"].to_pylist()), "<u2").reshape(-1, PLACES)


def _similar_signatures(least: int, keys: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for region in _groups(batches, keys):
            marks = _signatures(region)
            near = lambda x, pool: (marks[pool] == marks[x]).sum(axis=1) >= least
            found = list(_spread(len(marks), near))
            if found:
                yield _link_batch(region["node"].to_numpy(), found)
    return run


def _levels() -> list[list[np.ndarray]]:
    """For each depth of the forest, the places that its orders begin with.

    Deeper prefixes are shared by fewer similar texts, so they need more orders. Each order
    takes the next places of a random permutation.
    """
    draw, levels = np.random.default_rng(13), []
    for depth in DEPTHS:
        orders = math.ceil(math.log(MISSED) / math.log(1 - 0.8**depth))
        blocks: list[np.ndarray] = []
        while len(blocks) < orders:
            mixed = draw.permutation(PLACES)
            blocks += np.split(mixed[:PLACES // depth * depth], PLACES // depth)
        levels.append(blocks[:orders])
    return levels


def _prefixes(orders: list[np.ndarray]):
    """Each signature's prefix in every order, as a hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = _signatures(batch).astype(np.uint64) + np.uint64(1)
            for order, places in enumerate(orders):
                prefix = (marks[:, places] * _FACTORS[:len(places)]).sum(axis=1, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), pa.array(np.full(len(marks), order, np.int32)), pa.array(prefix.view(np.int64))],
                    names=["node", "order", "prefix"],
                )
    return run


def _apart(held: DataFrame, links: DataFrame) -> DataFrame:
    """Parts of crowded regions in which all members meet that ``links`` don't connect yet.

    ``held`` has the members ``(node, order, prefix)``. Those of a region's largest cluster needn't
    meet each other. They and the others are cut into parts, and each part of the others is
    compared with every part.
    """
    region = ["order", "prefix"]
    members = staged(
        held.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node")), "crowded-members")
    largest = members.groupBy(*region, "component").agg(F.count(F.lit(1)).alias("n")).groupBy(*region).agg(
        F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n")).where("main.n < n")
    inside, outside = F.ceil(F.col("main.n") / CROWDED), F.ceil((F.col("n") - F.col("main.n")) / CROWDED)
    cut = largest.select(*region, F.col("main.component").alias("main"), inside.alias("inside"), outside.alias("outside"))
    mixed = F.xxhash64("node")
    own = F.when(F.col("component") == F.col("main"), F.col("outside") + F.pmod(mixed, "inside")).otherwise(F.pmod(mixed, "outside"))
    last = F.when(F.col("own") < F.col("outside"), F.col("outside") + F.col("inside")).otherwise(F.col("outside")) - 1
    others = F.array_except(F.sequence(F.lit(0).cast("long"), last), F.array("own"))
    pair = F.least("own", "other") * (F.col("inside") + F.col("outside")) + F.greatest("own", "other")
    return (
        members.join(broadcast_if_small(staged(cut, "mixed-regions")), region).withColumn("own", own.cast("long"))
        .withColumn("other", F.explode(others)).select("node", F.lit(0).alias("level"), *region, pair.cast("long").alias("part"))
    )


def _loose_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between ``sets(node, signature)`` whose signatures agree well."""
    first = staged(sets.groupBy("signature").agg(F.min("node").alias("node")), "signatures")
    equal = sets.join(first.withColumnRenamed("node", "b"), "signature").where("node <> b").select(F.col("node").alias("a"), "b")
    regions, todo, levels, full = [], first, _levels(), None
    for depth, orders in enumerate(levels, 1):
        rows = todo.select("node", "signature").mapInArrow(_prefixes(orders), "node long, order int, prefix long")
        sizes = staged(rows.groupBy("order", "prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "regions")
        calm, crowded = sizes.where(F.col("n") <= CROWDED), sizes.where(F.col("n") > CROWDED)
        found = rows.join(broadcast_if_small(calm), ["order", "prefix"])
        regions.append(found.select("node", F.lit(depth).alias("level"), "order", "prefix", F.lit(0).cast("long").alias("part")))
        if crowded.isEmpty():
            break
        held = rows.join(broadcast_if_small(crowded), ["order", "prefix"])
        if depth < len(levels):
            todo = staged(first.join(held.select("node").distinct(), "node"), "crowded-signatures")
        else:
            full = held.select("node", "order", "prefix")
            parts = F.ceil(F.col("n") / CROWDED)
            own = F.pmod(F.xxhash64("node"), parts)
            part = F.explode(F.when(own == 0, F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(own)))
            regions.append(held.select("node", F.lit(depth).alias("level"), "order", "prefix", part.alias("part")))
    region = ["level", "order", "prefix", "part"]

    def near(parts: DataFrame) -> DataFrame:
        return (
            parts.join(first, "node").repartition(*region).sortWithinPartitions(*region)
            .mapInArrow(_similar_signatures(_agreeing(percent), region), "a long, b long")
        )

    links = equal.unionByName(near(reduce(DataFrame.unionByName, regions)))
    if full is None:
        return links
    links = staged(links, "loose-links")
    return links.unionByName(near(_apart(full, links)))


def _sets(width: int):
    """The shingle sets of clustered texts; repeated rows of a batch come once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bytes"):
            places = np.stack([batch.column(c).to_numpy() for c in ("node", "part")])
            _, once = np.unique(places, axis=1, return_index=True)
            batch = batch.take(pa.array(once))
            sets = [shingles(t, width).tobytes() for t in batch.column("bytes").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("cluster", "part", "node", "signature")), pa.array(sets, pa.binary())],
                names=["cluster", "part", "node", "signature", "hashes"],
            )
    return run


def _similar_sets(percent: int):
    """Links between the sets of a cluster that share ``percent`` of their union."""
    least = _agreeing(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cluster in _groups(batches, ["cluster", "part"]):
            marks = _signatures(cluster)
            sets = [np.frombuffer(h, np.uint64) for h in cluster["hashes"].to_pylist()]
            sizes = np.array([len(s) for s in sets])
            numbers, codes = np.unique(np.concatenate(sets), return_inverse=True)
            codes = np.split(codes, np.cumsum(sizes)[:-1])
            member = np.zeros(len(numbers), bool)

            def near(x: int, pool: np.ndarray) -> np.ndarray:
                hit = (marks[pool] == marks[x]).sum(axis=1) >= least
                hit &= 100 * np.minimum(sizes[pool], sizes[x]) >= percent * np.maximum(sizes[pool], sizes[x])
                at = np.flatnonzero(hit)
                member[codes[x]] = True
                both = np.array([np.count_nonzero(member[codes[y]]) for y in pool[at]], np.int64)
                member[codes[x]] = False
                hit[at] = 100 * both >= percent * (sizes[pool[at]] + sizes[x] - both)
                return hit

            found = list(_spread(len(sets), near))
            if found:
                yield _link_batch(cluster["node"].to_numpy(), found)

    return run


def _sliced(members: DataFrame) -> DataFrame:
    """``members`` with a ``part`` of their cluster to be compared in, or several.

    A cluster of up to two slices is one part; of a larger one every two slices are.
    """
    total = members.groupBy("cluster").agg(F.ceil(F.sum(F.col("size") * 8 + 2 * PLACES) / SLICE_BYTES).alias("slices"))
    large = broadcast_if_small(staged(total.where("slices > 2"), "large-clusters"))
    own = F.pmod(F.xxhash64("node"), F.col("slices"))
    others = F.when(F.col("slices").isNull(), F.array(F.lit(None).cast("long"))).otherwise(
        F.array_except(F.expr("sequence(0L, slices - 1)"), F.array("own")))
    pair = F.least("own", "other") * F.col("slices") + F.greatest("own", "other")
    return (
        members.join(large, "cluster", "left").withColumn("own", own).withColumn("other", F.explode(others))
        .withColumn("part", F.coalesce(pair, F.lit(-1)).cast("long")).drop("slices", "own", "other")
    )


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with its group of texts that share most of their shingles.

    Texts are linked if at least ``percent`` of the shingles of ``width`` words that either has
    are in both, and links form groups. ``docs`` needs ``doc_id`` and ``text``. Returns
    ``doc_id``, ``n_shingles`` (distinct ones) and ``component_id``, the smallest id in the group,
    a null id being the largest. Texts without words and null texts have no shingles and are
    linked with nothing. An empty table gives no rows.
    """
    narrow = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text_of("text")).alias("text_hash"),
        text_of("text").cast("binary").alias("bytes"),
    )
    rows = staged(
        narrow.mapInArrow(_sketches(width), "doc_id long, text_hash long, size long, digest binary, signature binary"),
        "sketches",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")).alias("first")
    sets = staged(
        rows.where("size > 0").groupBy("digest", "signature", "size").agg(first, F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "shingle-sets",
    )
    clusters = components(_loose_links(sets.select("node", "signature"), percent)).withColumnRenamed("component", "cluster")
    members = _sliced(staged(sets.join(clusters, "node").select("cluster", "node", "size", "signature", "first"), "clustered"))
    wanted = broadcast_if_small(staged(
        members.select("cluster", "part", "node", "signature", F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash")),
        "cluster-parts",
    ), 100_000)
    links = (
        narrow.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
        .mapInArrow(_sets(width), "cluster long, part long, node long, signature binary, hashes binary")
        .repartition("cluster", "part").sortWithinPartitions("cluster", "part")
        .mapInArrow(_similar_sets(percent), "a long, b long")
    )
    joined = sets.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = joined.groupBy("component").agg(F.min("first").alias("least"), F.sum("copies").alias("n")).where("n > 1")
    named = joined.join(least, "component").select("digest", F.col("least.doc_id").alias("least_id"), F.lit(True).alias("grouped"))
    return rows.join(broadcast_if_small(staged(named, "named-sets")), "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("grouped"), F.col("least_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
