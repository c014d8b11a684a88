"""Exact deduplication by exchanging compressed fingerprints.

Only texts that probably have a copy are moved:

1. While the documents are scanned, each task gathers short fingerprints of its texts
   into cells, one per owner (a range of fingerprints), sorted and Golomb-coded.
2. Every owner merges the codes of its range and answers each cell with a bitmap of the
   fingerprints that occur more than once.
3. The texts behind the marked fingerprints, the suspects, are grouped byte for byte.

Texts are equal when their UTF-8 bytes are; null counts as the empty text. Within a
group the row with the largest id stays, a null id being the smallest; of rows that
repeat that id as well, exactly one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpath.llm import rice
from pairpath.llm.tables import broadcast_if_small, packed, parts_for, staged, text_of

# Rows whose fingerprints one cell group holds, and fingerprints one owner merges.
CELL_ROWS = 500_000
OWNER_ROWS = 2_000_000

# Bits beyond log2(rows): one text in 2^SPARE_BITS without a copy becomes a suspect.
SPARE_BITS = 10

_CELLS = "cell long, owner int, codes binary, slots binary, ids array<long>, digests array<binary>"


def _fingerprint(bits: int):
    return F.shiftrightunsigned(F.xxhash64(text_of("text")), 64 - bits)


def _cells(bits: int, owners: int):
    """Gather scanned rows into coded cells; ``slots`` says which code a row has."""

    def flush(table: pa.Table, number: int) -> pa.RecordBatch:
        prints = table["print"].to_numpy().astype(np.uint64)
        order = np.argsort(prints, kind="stable")
        distinct, first, counts = np.unique(prints[order], return_index=True, return_counts=True)
        owner_of = ((distinct * np.uint64(owners)) >> np.uint64(bits)).astype(np.int64)
        cuts = np.searchsorted(owner_of, np.arange(owners + 1))
        table = table.take(pa.array(order)).combine_chunks()
        out = {name: [] for name in ("cell", "owner", "codes", "slots", "ids", "digests")}
        for owner in range(owners):
            a, b = cuts[owner], cuts[owner + 1]
            if a == b:
                continue
            rows = slice(first[a], first[b] if b < len(first) else len(prints))
            part = table.slice(rows.start, rows.stop - rows.start)
            out["cell"].append(number)
            out["owner"].append(owner)
            # A repeat within the cell is known here; its code is sent all the same, so
            # that other cells learn of it, and the owner is told by the slots' length.
            out["codes"].append(rice.encode(distinct[a:b], 1 << bits))
            out["slots"].append(np.repeat(np.arange(b - a, dtype=np.uint32), counts[a:b]).tobytes())
            out["ids"].append(part["id"].to_pylist())
            out["digests"].append(part["digest"].to_pylist())
        return pa.RecordBatch.from_arrays([
            pa.array(out["cell"], pa.int64()), pa.array(out["owner"], pa.int32()),
            pa.array(out["codes"], pa.binary()), pa.array(out["slots"], pa.binary()),
            pa.array(out["ids"], pa.list_(pa.int64())), pa.array(out["digests"], pa.list_(pa.binary())),
        ], names=list(out))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= CELL_ROWS:
                yield flush(pa.Table.from_batches(held), number)
                held, rows, number = [], 0, number + 1
        if rows:
            yield flush(pa.Table.from_batches(held), number)

    return run


def _answer(cells: pd.DataFrame) -> pd.DataFrame:
    """An owner's reply: for each cell, one bit per code that occurs in several cells."""
    codes = [rice.decode(c) for c in cells["codes"]]
    _, where, counts = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
    repeated = counts[where] > 1
    cuts = np.cumsum([len(c) for c in codes])[:-1]
    return pd.DataFrame({
        "cell": cells["cell"], "owner": cells["owner"],
        "bitmap": [np.packbits(x).tobytes() for x in np.split(repeated, cuts)],
    })


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells and their bitmaps back as rows, each with a mark if its text may have a copy."""
    for batch in batches:
        for cell in batch.to_pylist():
            slots = np.frombuffer(cell["slots"], np.uint32)
            marked = np.unpackbits(np.frombuffer(cell["bitmap"], np.uint8))[slots].astype(bool)
            marked |= np.bincount(slots)[slots] > 1
            n = len(slots)
            # Owners number below 2^20 and rows in a cell below 2^24, so a row id is unique.
            row = (np.int64(cell["cell"] >> 32) << 40) + (np.int64(cell["cell"] & 0xFFFF) << 24)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(n) + row), pa.array(np.full(n, cell["owner"], np.int32)),
                pa.array(cell["ids"], pa.int64()), pa.array(cell["digests"], pa.binary()), pa.array(marked),
            ], names=["row", "owner", "id", "digest", "suspect"])


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``keep_id`` (the id that
    stays), ``group_size``, ``kept`` and ``text_sha256``; an empty table gives no rows.
    """
    total = docs.count()
    bits = min(62 - 20, max(total, 1).bit_length() + SPARE_BITS)
    owners = min(parts_for(total, OWNER_ROWS, docs), 1 << 20)
    narrow = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        F.unhex(F.sha2(text_of("text"), 256)).alias("digest"),
        _fingerprint(bits).alias("print"),
    )
    cells = staged(narrow.mapInArrow(_cells(bits, owners), _CELLS), "dedup-cells")
    bitmaps = cells.select("cell", "owner", "codes").groupBy("owner").applyInPandas(
        _answer, "cell long, owner int, bitmap binary"
    )
    rows = staged(
        cells.drop("codes").join(bitmaps, ["cell", "owner"]).mapInArrow(
            _rows, "row long, owner int, id long, digest binary, suspect boolean"
        ),
        "dedup-rows",
    )
    groups = (
        rows.where("suspect").groupBy("digest")
        .agg(F.max(F.struct("id", "row", "owner")).alias("keep"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    groups = broadcast_if_small(staged(groups.join(_verified(docs, groups), ["digest", "copies"]), "dedup-groups"))
    found = F.col("copies").isNotNull()
    return rows.join(groups, "digest", "left").select(
        F.col("id").alias("doc_id"),
        F.when(found, F.col("keep.id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (~found | ((F.col("keep.row") == F.col("row")) & (F.col("keep.owner") == F.col("owner")))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _verified(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Suspect texts grouped by their bytes: the digest and the number of copies of each.

    Copies are combined in the task that reads them, so a text that a third of all rows
    share crosses the network once per task.
    """
    suspects = broadcast_if_small(staged(groups.select("digest"), "dedup-suspects"))
    return (
        docs.select(text_of("text").alias("text"))
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
        .join(suspects, "digest", "left_semi")
        .groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
        .select(F.unhex(F.sha2("text", 256)).alias("digest"), "copies")
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, every column as it was."""
    rows = copy_groups(docs).where("group_size > 1").select("keep_id", "text_sha256").distinct()
    stays = broadcast_if_small(staged(rows, "dedup-stays"))
    keyed = packed(docs, text_sha256=F.sha2(text_of("text"), 256), id=F.col("doc_id").cast("long"))
    joined = keyed.join(stays.withColumn("copied", F.lit(True)), "text_sha256", "left")
    alone = joined.where("copied IS NULL").select("row.*")
    winners = joined.where("copied AND id <=> keep_id")
    # Rows that repeat both id and text are one document delivered twice.
    return alone.unionByName(winners.dropDuplicates(["text_sha256"]).select("row.*"))
