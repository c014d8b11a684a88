"""Batch-by-batch maintenance of stored tables, resumable after a stop.

Each batch adds parts to a :class:`~pairpath.plans.store.Store` and is committed in one step
together with what it covered, so files and rows are applied exactly once however runs are
split, batched or interrupted:

* histories are a table with one row per user, of which a batch replaces what it touches;
* current ratings add each batch's most recent ones, and are merged when they are read;
* with both it is noted what each day of arrival held;
* co-ratings add the pairs that a batch's ratings make with each other and with earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairpath.functions.current import recency_key
from pairpath.operators.ratings import user_slices
from pairpath.plans.store import Store
from pairpath.session import cut_lineage
from pairpath.sources.lines import ingest_rating_lines


def _days(ratings: DataFrame) -> dict[str, str]:
    """For each day of arrival, the number of its rows and a checksum of what they hold."""
    row = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in sorted(ratings.columns)])
    days = ratings.groupBy(F.to_date("ingested_at").cast("string").alias("day")).agg(
        F.concat_ws(":", F.count(F.lit(1)), F.sum(row.cast("decimal(20)"))).alias("held"))
    return {r["day"]: r["held"] for r in days.collect()}


def arrivals(store: Store, ratings: DataFrame, cuts: Sequence[str]) -> Iterator[tuple[DataFrame, DataFrame | None, dict]]:
    """What the store doesn't hold yet, in batches cut at ``cuts`` of ``ingested_at``.

    A commit notes for each day of arrival what its rows hold, so rows are found whenever they
    turn up, also with an arrival time that earlier runs have passed. Each batch consists of whole
    days; a cut within a day comes before it. It comes with the notes to commit and, if some
    of its days were applied before with other rows, with all rows applied so far or now.
    """
    now, done = _days(ratings), dict(store.latest()["notes"].get("days", {}))
    day = F.to_date("ingested_at").cast("string")
    changed = sorted(d for d in now if d in done and done[d] != now[d])
    fresh = sorted(d for d in now if d not in done)
    edges = [*sorted(str(c)[:10] for c in cuts), "9"]
    batches = [changed] + [[d for d in fresh if low <= d < high] for low, high in zip(["", *edges], edges)]
    for days in filter(None, batches):
        done |= {d: now[d] for d in days}
        again = ratings.where(day.isin(sorted(done))) if days is changed else None
        yield ratings.where(day.isin(days)), again, {"days": done}


# Latest rating per user and movie ------------------------------------------------------

_LATEST = ("user_id string, movie_id string, w struct<timed:boolean, rated_at:timestamp, "
           "ingested_at:timestamp, rating:int>")


def _most_recent(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "movie_id").agg(F.max("w").alias("w"))


def merge_latest(store: Store, batch: DataFrame, notes: dict | None = None) -> None:
    """Merge one batch of ratings; batches may come in any order, and again.

    A batch is added as a part with one row per user and movie. Rewriting the table for every batch
    would move all earlier ratings each time.
    """
    rated = batch.where(F.col("rating").isNotNull())
    best = _most_recent(rated.select("user_id", "movie_id", recency_key().alias("w")))
    if store.crowded("latest"):
        best = _most_recent(store.read("latest", _LATEST).unionByName(best))
        store.commit({"latest": best}, notes=notes, replace=["latest"])
    else:
        store.commit({"latest": best}, notes=notes)


def current_ratings(store: Store) -> DataFrame:
    """Each user's current rating of each movie; parts that batches added are merged once, into one part."""
    if len(store.latest()["parts"].get("latest", [])) > 1:
        store.commit({"latest": _most_recent(store.read("latest", _LATEST))}, replace=["latest"])
    return store.read("latest", _LATEST).select(
        "user_id", "movie_id", F.col("w.rating").alias("rating"), F.col("w.rated_at").alias("rated_at")
    )


def latest_rating_upsert(spark: SparkSession, ratings: DataFrame, path: str, cuts: Sequence[str]) -> DataFrame:
    """Apply what arrived since the last run, in batches, and return the current ratings."""
    store = Store(spark, path)
    for batch, _, notes in arrivals(store, ratings, cuts):
        merge_latest(store, batch, notes)
    return current_ratings(store)


# Per-user histories -------------------------------------------------------------------

_RATINGS = "user_id string, movie_id string, rating int"


def histories_of(ratings: DataFrame) -> DataFrame:
    """Each user's ratings, sorted."""
    return ratings.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("movie_id", "rating"))).alias("items"))


_HISTORIES = "user_id string, items array<struct<movie_id:string,rating:int>>"


def add_to_histories(store: Store, rated: DataFrame, notes: dict | None = None) -> None:
    """Add new ratings to the stored histories of their users."""

    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.unionByName(new).groupBy("user_id").agg(F.sort_array(F.flatten(F.collect_list("items"))).alias("items"))

    store.upsert("histories", histories_of(rated), ["user_id"], notes, merge)


def histories_upsert(spark: SparkSession, ratings: DataFrame, path: str, cuts: Sequence[str]) -> DataFrame:
    """Apply what arrived since the last run, in batches, and return the stored histories.

    If a day that was applied before has other rows now, its users' histories are built anew.
    """
    store = Store(spark, path)
    for batch, again, notes in arrivals(store, ratings, cuts):
        if again is None:
            add_to_histories(store, batch.where(F.col("rating").isNotNull()), notes)
        else:
            touched = again.where("rating IS NOT NULL").join(batch.select("user_id").distinct(), "user_id", "left_semi")
            store.upsert("histories", histories_of(touched), ["user_id"], notes)
    return store.read("histories", _HISTORIES)


# Incremental co-ratings ------------------------------------------------------------------

# Files whose batches are worked on together; each batch is still committed on its own.
FILES_AT_ONCE = 1000

_PAIRS = "item_1 string, item_2 string, user_id string, rating_1 int, rating_2 int, copies bigint"


def new_pairs(ratings: DataFrame) -> DataFrame:
    """The pair rows that batches add: ``(item_1, item_2, user_id, rating_1, rating_2, copies, batch)``.

    ``ratings`` have the ``batch`` they came with, 0 for those that are paired with each other
    already. A pair belongs to the later batch of its two ratings.
    """
    groups = ratings.groupBy("user_id", "movie_id", "rating", "batch").agg(F.count(F.lit(1)).alias("copies"))
    # Few ratings make many pairs, so they are spread out whatever their size.
    tasks = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a, b, keys = user_slices(groups, ["movie_id", "rating", "batch"], tasks=tasks)
    first, second = (F.struct(f"{side}.movie_id", f"{side}.rating", f"{side}.batch") for side in "ab")
    batch = F.greatest("a.batch", "b.batch")
    copies = F.when(first == second, F.col("a.copies") * (F.col("a.copies") - 1) / 2).otherwise(
        F.col("a.copies") * F.col("b.copies")).cast("bigint")
    return a.join(b, keys & (first <= second) & (batch > 0)).select(
        F.col("a.movie_id").alias("item_1"), F.col("b.movie_id").alias("item_2"), F.col("a.user_id").alias("user_id"),
        F.col("a.rating").alias("rating_1"), F.col("b.rating").alias("rating_2"), copies.alias("copies"), batch.alias("batch"),
    ).where("copies > 0")


def apply_co_rating_files(spark: SparkSession, path: str, lines: DataFrame, batches: Sequence[Sequence[str]]) -> None:
    """Apply batches of landed files: their ratings, and the pairs these make with each other and earlier ones."""
    store = Store(spark, path)
    files = F.broadcast(spark.createDataFrame(
        [(name, number) for number, names in enumerate(batches, 1) for name in names], "file_name string, batch int"))
    ratings, quarantine = ingest_rating_lines(lines.join(files, "file_name", "left_semi"), strict=False)
    new = cut_lineage(ratings.join(files, "file_name").select("user_id", "movie_id", "rating", "batch"))
    past = store.read("ratings", _RATINGS).join(new.select("user_id").distinct(), "user_id", "left_semi")
    pairs = new_pairs(past.withColumn("batch", F.lit(0)).unionByName(new))
    store.commit({"ratings": new, "pairs": pairs, "quarantine": quarantine.join(files, "file_name")}, batches=batches)


def stored_co_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Every pair with its raters, from the pair rows of all batches."""
    rater = F.struct("user_id", "rating_1", "rating_2")
    repeated = Store(spark, path).read("pairs", _PAIRS).select(
        "item_1", "item_2", F.explode(F.array_repeat(rater, F.col("copies").cast("int"))).alias("rater"))
    return repeated.groupBy("item_1", "item_2").agg(F.sort_array(F.collect_list("rater")).alias("raters"))


def co_rating_incremental(spark: SparkSession, lines: DataFrame, path: str,
                          files_per_batch: int = 1, max_batches: int | None = None) -> DataFrame:
    """Apply the landed files that no commit covers yet, in name order; return the table.

    ``max_batches`` stops a run early, as a scheduler's time budget would.
    """
    store, done = Store(spark, path), 0
    landed = cut_lineage(lines.select("file_name").distinct())
    while max_batches is None or done < max_batches:
        together = max(1, FILES_AT_ONCE // files_per_batch)
        if max_batches is not None:
            together = min(together, max_batches - done)
        waiting = landed.join(store.names(), F.col("file_name") == F.col("name"), "left_anti")
        files = [r[0] for r in waiting.orderBy("file_name").limit(files_per_batch * together).collect()]
        if not files:
            break
        batches = [files[i:i + files_per_batch] for i in range(0, len(files), files_per_batch)]
        apply_co_rating_files(spark, path, lines, batches)
        done += len(batches)
    return stored_co_ratings(spark, path)


# Streams ---------------------------------------------------------------------------------

def upsert_by_key(store: Store, rows: DataFrame, keys: Sequence[str], batch: int) -> None:
    """Add complete values by key; a batch that was committed before is left as it is."""
    if store.latest()["notes"].get("batch", -1) >= batch:
        return
    rows = rows.withColumn("number", F.lit(batch).cast("bigint"))
    if store.crowded("rows"):
        stored = store.read("rows", rows.schema)
        rows = current_rows(stored.unionByName(rows), keys, drop=False)
        store.commit({"rows": rows}, notes={"batch": batch}, replace=["rows"])
    else:
        store.commit({"rows": rows}, notes={"batch": batch})


def current_rows(rows: DataFrame, keys: Sequence[str], drop: bool = True) -> DataFrame:
    """For each key the row with the greatest ``number``."""
    rest = [c for c in rows.columns if c not in keys and c != "number"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct("number", *rest), "number").alias("r"))
    return newest.select(*keys, *[f"r.{c}" for c in rest], *([] if drop else ["r.number"]))
