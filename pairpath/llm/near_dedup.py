"""SimHash near-duplicates, found with pivot distance tables.

A text's fingerprint has 64 bits; texts that share most of their word shingles differ in
few of them. Documents are linked when their fingerprints differ in at most a given
number of bits, and everything that links connect is one group.

For every fingerprint the Hamming distances to a fixed set of reference fingerprints, the
pivots, are computed once. By the triangle inequality two fingerprints within ``d`` bits
differ by at most ``d`` in each of these distances, so most pairs are discarded by the
largest difference of their table rows and only survivors are compared bit by bit.

The tables are built per bucket: a fingerprint is cut into blocks, and two within ``d``
bits agree in all but ``d`` blocks at least, so each choice of blocks that may agree names
one bucket. No pair is missed, and unrelated fingerprints rarely meet. A bucket returns a
link or two per member, not its pairs. A very large bucket is cut into slices, and every two
slices are compared apart from the others, so that no task searches all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pairpath.llm.components import components
from pairpath.llm.tables import broadcast_if_small, packed, slices, staged, text_of

SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 8, np.uint64)

# Buckets up to this size are compared all at once, larger ones by search from seeds.
SMALL_BUCKET = 16

# Members of a slice. Buckets of more than two slices are cut, as estimated from one
# fingerprint in ``SAMPLED``.
SLICE = 16_384
SAMPLED = 64

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes, width: int = 3) -> int:
    """SimHash of the word shingles of a UTF-8 text; 0 for a text without words.

    A-Z count as a-z, words end at ASCII white space, and repeated shingles count again.
    A text with fewer than ``width`` words is a single shingle. A bit is set if more than
    half of the shingles' hashes have it.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    ends = starts[min(width, len(words)):]
    hashes = np.array([xxh64_intdigest(line[a:b - 1], SEED) for a, b in zip(starts, ends)], np.uint64)
    # Bits are added up in bytes, 255 hashes at a time, then in full.
    padded = np.zeros(-(-len(hashes) // 255) * 255, "<u8")
    padded[:len(hashes)] = hashes
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 255, 64)
    counts = np.add.reduce(bits, axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bytes"):
            prints = np.array([fingerprint(t, width) for t in batch.column("bytes").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(prints.view(np.int64))],
                names=["doc_id", "text_hash", "print"],
            )
    return run


def _blocks(distance: int, rows: int) -> list[int]:
    """Bit masks, one per choice of blocks that may agree.

    With more rows the blocks get narrower, so that the agreeing part has more bits than
    the number of fingerprints and unrelated ones stay apart.
    """
    n = distance + 1
    while n < 16 and 64 * (n - distance) // n < max(rows, 2).bit_length() + 4:
        n += 1
    edges = [64 * i // n for i in range(n + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, n - distance)]


def _within(distance: int, x, y, px, py) -> np.ndarray:
    """Pairs within ``distance`` bits: pivot distances discard, popcounts verify."""
    near = np.ones(np.broadcast(x, y).shape, bool)
    for a, b in zip(px, py):
        near &= np.abs(a - b) <= distance
    at = np.flatnonzero(near)
    take = lambda v: v[at] if np.ndim(v) else v
    return at[np.bitwise_count(take(x) ^ take(y)) <= distance]


def _search(distance: int, prints: np.ndarray, table: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join a large bucket's connected members, each member being reached once.

    Members that a search has reached leave the pool, so a dense group of near copies
    costs few passes over it.
    """
    pool = np.arange(len(prints))
    while len(pool):
        front, pool = [pool[0]], pool[1:]
        while front and len(pool):
            x = front.pop()
            hit = _within(distance, prints[x], prints[pool], table[:, x], table[:, pool])
            if len(hit):
                found = pool[hit]
                yield np.full(len(found), prints[x]), prints[found]
                front.extend(found)
                pool = np.delete(pool, hit)


def _links(distance: int):
    """Links within the buckets of a partition that is sorted by bucket."""

    def compare(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1), [True]]))
        sizes = np.diff(edges)
        shared = np.repeat(sizes > 1, sizes)
        size_of = np.repeat(sizes, sizes)[shared]
        bucket, prints = np.repeat(np.arange(len(sizes)), sizes)[shared], prints[shared]
        table = np.bitwise_count(prints ^ PIVOTS[:, None]).astype(np.int8)
        a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        small = np.flatnonzero(size_of <= SMALL_BUCKET)
        for step in range(1, SMALL_BUCKET):
            i, j = small[:-step], small[step:]
            same = bucket[i] == bucket[j]
            i, j = i[same], j[same]
            hit = _within(distance, prints[i], prints[j], table[:, i], table[:, j])
            a.append(prints[i[hit]])
            b.append(prints[j[hit]])
        large = np.flatnonzero(size_of > SMALL_BUCKET)
        for part in np.split(large, np.flatnonzero(np.diff(bucket[large])) + 1) if len(large) else []:
            for x, y in _search(distance, prints[part], table[:, part]):
                a.append(x)
                b.append(y)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(v).view(np.int64)) for v in (a, b)], names=["a", "b"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows = np.stack([batch.column(c).to_numpy() for c in ("choice", "part", "print")], axis=1)
            change = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
            cut = change[-1] + 1 if len(change) else 0
            if held and (cut or (held[-1][-1, :2] != rows[-1, :2]).any()):
                whole = np.concatenate([*held, rows[:cut]])
                yield compare(whole[:, :2], whole[:, 2].astype(np.int64).view(np.uint64))
                held = []
            elif cut:
                yield compare(rows[:cut, :2], rows[:cut, 2].astype(np.int64).view(np.uint64))
            held.append(rows[cut:])
        if held:
            whole = np.concatenate(held)
            yield compare(whole[:, :2], whole[:, 2].astype(np.int64).view(np.uint64))

    return run


def _buckets(prints: DataFrame, distance: int, rows: int) -> list[DataFrame]:
    """``(choice, part, print)`` dealt out by bucket, which ``choice`` and ``part`` name.

    If there are very large buckets, they come as a second frame, in which every two slices
    of one form a bucket and there are as many partitions as such buckets.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in _blocks(distance, rows)]
    keyed = prints.select(
        "print",
        F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "part"),
    ).select(F.col("choice").cast("long").alias("choice"), "part", "print")
    key = ["choice", "part"]
    sample = keyed.where(F.pmod(F.xxhash64("print"), F.lit(SAMPLED)) == 0)
    sizes = sample.groupBy(key).agg(F.ceil(F.count("*") * SAMPLED / SLICE).alias("slices"))
    large = staged(sizes.where("slices > 2"), "large-buckets")
    pairs = large.agg(F.sum(F.expr("slices * (slices - 1) div 2"))).first()[0]
    if not pairs:
        return [keyed.repartition(*key)]
    large = broadcast_if_small(large)
    own = F.pmod(F.xxhash64(F.lit("slice"), "print"), F.col("slices"))
    met = keyed.join(large, key).withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0L, slices - 1)")))
    pair = F.least("own", "other") * F.col("slices") + F.greatest("own", "other")
    cut = met.where("own != other").select((F.col("choice") + len(masks) * pair).alias("choice"), "part", "print")
    return [keyed.join(large, key, "left_anti").repartition(*key), cut.repartition(pairs, *key)]


def near_links(prints: DataFrame, distance: int, rows: int) -> DataFrame:
    """Links ``(a, b)`` that connect every pair of ``prints(print)`` within ``distance`` bits.

    ``prints`` are distinct. Pairs may be joined through others instead of directly.
    """
    links = [
        dealt.sortWithinPartitions("choice", "part").mapInArrow(_links(distance), "a long, b long")
        for dealt in _buckets(prints, distance, rows)
    ]
    return reduce(DataFrame.unionByName, links)


def near_groups(docs: DataFrame, distance: int = 3, width: int = 3) -> DataFrame:
    """One row per document with its fingerprint and its group of near copies.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``fingerprint`` (16 hex
    digits), ``component_id`` (the smallest id in the group), ``text_hash`` and ``kept``,
    true for the one document of each group that stays: the smallest id, and of texts that
    share it the one with the smaller hash. Null texts and texts without words have
    fingerprint zero and link like any other; null ids come last. An empty table gives no
    rows.
    """
    narrow = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text_of("text")).alias("text_hash"),
        text_of("text").cast("binary").alias("bytes"),
    )
    rows = staged(narrow.mapInArrow(_fingerprints(width), "doc_id long, text_hash long, print long"), "prints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")).alias("first")
    prints = staged(rows.groupBy("print").agg(first), "distinct-prints")
    links = near_links(prints.select("print"), distance, prints.count())
    placed = staged(
        prints.join(components(links).withColumnRenamed("node", "print"), "print", "left")
        .select("print", "first", F.coalesce("component", "print").alias("component")),
        "placed-prints",
    )
    least = broadcast_if_small(staged(placed.groupBy("component").agg(F.min("first").alias("first")), "near-groups"))
    named = broadcast_if_small(staged(placed.drop("first").join(least, "component"), "named-prints"))
    return rows.join(named, "print").select(
        "doc_id",
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        "text_hash",
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))).alias("kept"),
    )


def without_near_copies(docs: DataFrame, distance: int = 3, width: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near copies, every column as it was.

    Rows that repeat both id and text are one document and stay or go together.
    """
    gone = near_groups(docs, distance, width).where("NOT kept").select("doc_id", "text_hash").distinct()
    gone = broadcast_if_small(staged(gone, "near-copies"))
    keyed = packed(docs, id=F.col("doc_id").cast("long"), hash=F.xxhash64(text_of("text")))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    return keyed.join(gone, same, "left_anti").select("row.*")
