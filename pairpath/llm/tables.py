"""Small helpers shared by the corpus operators: staging, size-checked broadcasts, batches."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairpath.session import scratch_path

# A frame of at most this many narrow rows (tens of bytes each) may be broadcast.
BROADCAST_ROWS = 1_000_000

# Text handed to Python at once is cut into groups of about this many bytes.
BATCH_BYTES = 16 << 20


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then read finished files: a lost executor costs a re-read, not a
    recomputation, and rows that carry generated ids keep them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when a staged ``df`` has at most ``max_rows`` rows.

    Larger frames come back as they are, for a shuffled join whose hot keys adaptive
    execution splits.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def packed(docs: DataFrame, **keys: Column) -> DataFrame:
    """``docs`` as one column ``row``, with ``keys`` beside it.

    Joins then can't confuse the caller's columns, whatever their names, with their own;
    ``select("row.*")`` brings them back.
    """
    columns = [F.col(f"`{c.replace('`', '``')}`") for c in docs.columns]
    return docs.select(F.struct(*columns).alias("row"), *[k.alias(n) for n, k in keys.items()])


def parts_for(rows: int, rows_per_part: int, df: DataFrame) -> int:
    """How many hash parts hold ``rows`` so that none exceeds ``rows_per_part`` on average."""
    shuffles = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffles, math.ceil(rows / rows_per_part), 1)


def text_of(column: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def utf8(column: str) -> Column:
    """The text column as UTF-8 bytes, null as no bytes; Python then need not decode it."""
    return text_of(column).cast("binary")


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of ``column`` at most.

    A single longer text comes alone and whole.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if i > start and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += int(size)
        yield batch.slice(start)


def gathered(batches: Iterator[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.Table]:
    """Put record batches together until they hold about ``limit`` bytes of ``column``."""
    held, size = [], 0
    for batch in slices(batches, column, limit):
        held.append(batch)
        size += batch.column(column).nbytes
        if size >= limit:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)
