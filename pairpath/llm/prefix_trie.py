"""The trie of conversation prefixes: which openings are shared, by whom, and what that saves.

Conversations that begin with the same turns share a path from the root. Most turns lie on
paths of a single conversation, and those need no exchange:

1. Every prefix gets a digest, chained from turn to turn.
2. A count-min sketch of the digests, two rows of counters of fixed size, is reduced to the
   counters above one. A prefix with a counter of one occurs once, and so do all that
   extend it.
3. These tails are turned into nodes where they are. Only prefixes that may be shared, and
   the first of each tail, are grouped across tasks and counted exactly, so a wrong guess
   of the sketch costs work but changes nothing.

Sums over subtrees need no walk up the tree. A node is named after its smallest member, and
each conversation names a part of its own path from some depth on. Every node and every
leaf is thus named by one conversation, and sums over a subtree are sums over its members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpath.llm.bitmaps import BITS, holds, shared_bitmap
from pairpath.llm.tables import staged, text_of

WORD = r"[^\x20\x09-\x0D]+"

# Ids whose digits are joined in one string before they are hashed in order.
ID_BLOCK = 1 << 16

_PATHS = "conv_id long, depth long, prefix binary, parent binary, words long, total long, last boolean"


def turn_digests(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turn, digest, words)``: each turn's role and text as a digest, and its words.

    Null roles and texts count as empty. Rows without ``conv_id`` belong to no conversation.
    """
    role, text = text_of("role"), text_of("text")
    return conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths of sorted conversations, one row per depth; one turn is held at a time.

    A turn without a digest is none: it stands for a conversation that may have no other.
    """
    names = ["conv_id", "depth", "prefix", "parent", "words", "total"]
    held = None
    for batch in batches:
        rows, last = [], []
        for conv, digest, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "words"))):
            if held is None or held[0] != conv:
                if held is not None:
                    rows.append(held)
                    last.append(True)
                held = (conv, 0, b"", None, 0, 0)
            if digest is not None:
                rows.append(held)
                last.append(False)
                _, depth, prefix, _, _, total = held
                held = (conv, depth + 1, hashlib.md5(prefix + digest).digest(), prefix, words, total + words)
        yield _paths(names, rows, last)
    if held is not None:
        yield _paths(names, [held], [True])


def _paths(names: list[str], rows: list[tuple], last: list[bool]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(names)
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, k) for c, k in zip(columns, kinds)), pa.array(last, pa.bool_())], names=[*names, "last"]
    )


def _counters(prefix: str):
    """The sketch's two counters of a prefix, one in each half of the bitmap."""
    half = lambda start: F.conv(F.substring(F.hex(prefix), start, 8), 16, 10).cast("long") % (BITS // 2)
    return F.array(half(1), half(9) + BITS // 2)


def _repeated(bitmap):
    """Whether a prefix may occur more than once; the root always does."""

    @F.pandas_udf("boolean")
    def run(prefixes: pd.Series) -> pd.Series:
        out = np.ones(len(prefixes), bool)
        some = np.flatnonzero(prefixes.str.len().fillna(0) > 0)
        digests = np.frombuffer(b"".join(prefixes.iloc[some]), ">u4").reshape(-1, 4)[:, :2].astype(np.uint64)
        cells = digests % np.uint64(BITS // 2)
        out[some] = holds(bitmap.value, cells[:, 0]) & holds(bitmap.value, cells[:, 1] + np.uint64(BITS // 2))
        return pd.Series(out)

    return run


def _joined_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the id strings of each prefix, which come in order."""
    now, digest = None, None
    for batch in batches:
        done = []
        for prefix, ids in zip(batch.column("prefix").to_pylist(), batch.column("ids").to_pylist()):
            if prefix != now:
                if digest:
                    done.append((now, digest.hexdigest()))
                now, digest = prefix, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _digests(done)
    if digest:
        yield _digests([(now, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
        names=["prefix", "ends_sha256"],
    )


def _ends(met: DataFrame) -> DataFrame:
    """``(prefix, ends_sha256)`` where conversations end: the digest of their ids in order."""
    block = F.expr(f"CAST(floor(conv_id / {ID_BLOCK}) AS BIGINT)").alias("block")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = met.where("last").groupBy("prefix", block).agg(ids.alias("ids"))
    return blocks.repartition("prefix").sortWithinPartitions("prefix", "block").mapInArrow(
        _joined_digest, "prefix binary, ends_sha256 string"
    )


def prefix_nodes(turns: DataFrame) -> DataFrame:
    """Every distinct conversation prefix as a node of the trie.

    ``turns`` are as ``turn_digests`` returns them, ordered by ``turn``, null first, equal
    turns by their digest; repeated rows are repeated turns. A conversation whose only row has
    no digest has no turns and ends at the root. Returns per node ``conv_id`` (its smallest
    member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (words that members beyond the first repeat, over the
    subtree) and ``ends_sha256`` (a digest of the ids that end there, in order and joined by
    commas). No conversations give no nodes.
    """
    paths = staged(
        turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
        .select("conv_id", "digest", "words").mapInArrow(_chain, _PATHS),
        "prefixes",
    )
    cells = paths.where("depth > 0").select(F.explode(_counters("prefix")).alias("cell"))
    repeated = _repeated(shared_bitmap(cells.groupBy("cell").count().where("count > 1")))
    screened = staged(paths.withColumn("met", repeated("prefix") | repeated("parent")), "screened-prefixes")
    met = screened.where("met")

    groups = staged(
        met.groupBy("prefix", "depth").agg(
            F.min("conv_id").alias("name"), F.count(F.lit(1)).alias("n"), F.count_if("last").alias("ending"),
            F.min(F.col("total") - F.col("words")).alias("before"),
        ),
        "prefix-groups",
    )
    # From which depth on a conversation names nodes, the words before that, and whether it
    # names a leaf. One that names none has its depth and words beyond its end.
    naming = groups.select(
        F.col("name").alias("conv_id"), F.struct("depth", "before").alias("since"),
        ((F.col("n") == 1) | (F.col("n") == F.col("ending"))).cast("int").alias("leaf"),
    )
    beyond = met.where("last").select(
        "conv_id", F.struct((F.col("depth") + 1).alias("depth"), F.col("total").alias("before")).alias("since"),
        F.lit(0).alias("leaf"),
    )
    named = naming.unionByName(beyond).groupBy("conv_id").agg(F.min("since").alias("since"), F.max("leaf").alias("leaf"))
    saved = F.greatest(F.lit(0), F.col("since.before") - F.col("total") + F.col("words"))
    nodes = staged(
        met.join(named, "conv_id").groupBy("prefix", "parent", "depth").agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
            F.count_if(~F.col("last") & (F.col("since.depth") <= F.col("depth") + 1)).alias("n_children"),
            F.sum("leaf").cast("long").alias("n_leaves"), F.sum(saved).alias("saved_tokens"),
        ),
        "shared-nodes",
    )
    root = nodes.where("depth = 0").select("conv_id").first()
    parents = nodes.where("depth > 0").select(F.col("prefix").alias("parent"), F.col("conv_id").alias("above"))
    above = F.when(F.col("depth") > 1, F.coalesce("above", "conv_id")).when(F.col("depth") == 1, F.lit(root and root[0]))
    shared = nodes.join(parents, "parent", "left").join(_ends(met), "prefix", "left").select(
        "conv_id", "depth", above.cast("long").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
    one = F.lit(1).cast("long")
    tails = screened.where("NOT met").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"),
        F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"), one.alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.sha2(F.when(F.col("last"), F.col("conv_id").cast("string")).otherwise(""), 256).alias("ends_sha256"),
    )
    return shared.unionByName(tails)
