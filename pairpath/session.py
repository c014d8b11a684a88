"""Session settings and the shared scratch area used by iterative and multi-step jobs.

Iterative operators (shortest paths, components, page rank) cut their lineage with
``DataFrame.checkpoint()``; jobs that stage intermediate tables write them under the
folder named by ``spark.checkpoint.dir``, which on a cluster is a shared file system.
The setting is read from the running session and never overridden when present.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on. Adaptive execution coalesces small shuffles, splits
# skewed join partitions (hot users, hub vertices) and re-plans joins at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``RECOMMENDED_CONF`` to the session and make sure a checkpoint folder is known."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; every staged table of a run lives under it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared checkpoint folder"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one staged table."""
    return f"{checkpoint_root(spark)}/pairpath-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the reliable checkpoint folder and return the truncated frame.

    Reliable checkpoints survive the loss of an executor, unlike local checkpoints. The
    checkpoint write re-runs only the last stage of ``df``: the shuffle files of the
    earlier stages are reused.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back.

    Unlike a checkpoint the result has its true size, from which the planner chooses joins.
    Loops that join their own results need this: estimates would multiply every round.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_schema(spark: SparkSession, name: str) -> Iterator[str]:
    """A new schema under the checkpoint root, dropped with its tables and files at the end."""
    schema = f"pairpath_{name}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{scratch_path(spark, name)}'")
    try:
        yield schema
    finally:
        spark.sql(f"DROP SCHEMA {schema} CASCADE")


def append_bucketed(df: DataFrame, table: str, keys: list[str], buckets: int, parts: tuple[str, ...] = ()) -> None:
    """Add ``df`` to a bucketed table, created if needed, with a folder per value of ``parts``.

    Joins and aggregations on exactly ``keys`` read such a table in place: only the other
    side is shuffled, into the same buckets. Each bucket gets one new file if ``df`` is
    partitioned by ``keys`` already; otherwise repartition it first.
    """
    df.write.partitionBy(*parts).bucketBy(buckets, *keys).mode("append").saveAsTable(table)
