"""Co-rating analysis: per-user histories, pair formation and per-pair rater lists.

For every user, the user's kept ratings ordered by (movie, rating) give one pair row for
every two positions i < j: (item_1, rating_1) from position i and (item_2, rating_2) from
position j. So item_1 <= item_2, and a movie rated twice gives a self-pair (M, M).

Pair formation is a self-join on the user. Repeated (user, movie, rating) rows are first
collapsed into one row with a ``copies`` count, so a row repeated k times contributes a
multiplicity instead of k rows to the join:

* two different groups g < h (ordered by (movie, rating)) give ``copies_g * copies_h`` rows;
* a group with c copies pairs with itself ``c * (c - 1) / 2`` times.

Counts never need the rows expanded; only the flat pair listing and the rater lists do.
The self-join is keyed on (user, slice): an ordinary user is one slice, and a user with
very many ratings is salted into several, so no single task forms all of a heavy
user's pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairpath.functions.ordering import with_position
from pairpath.session import stored

# Standard column names of a typed ratings frame.
USER, ITEM, RATING = "user_id", "movie_id", "rating"


def kept_ratings(ratings: DataFrame, user: str = USER, item: str = ITEM,
                 rating: str = RATING) -> DataFrame:
    """Project (user_id, movie_id, rating) and drop rows without a rating.

    Ids stay exact strings; repeated rows, re-ratings and out-of-range ratings are kept.
    """
    return ratings.select(
        F.col(user).cast("string").alias(USER),
        F.col(item).cast("string").alias(ITEM),
        F.col(rating).cast("int").alias(RATING),
    ).where(F.col(RATING).isNotNull())


def select_ratings(df: DataFrame, user: str, item: str, rating: str) -> DataFrame:
    """Typed ratings from any frame: (user_id, movie_id, rating), other fields dropped."""
    return df.select(
        F.col(user).cast("string").alias(USER),
        F.col(item).cast("string").alias(ITEM),
        F.col(rating).cast("int").alias(RATING),
    )


def user_histories(ratings: DataFrame) -> DataFrame:
    """One row per user: ``items`` = every kept (movie_id, rating), sorted, repeats kept."""
    kept = kept_ratings(ratings)
    return kept.groupBy(USER).agg(
        F.sort_array(F.collect_list(F.struct(F.col(ITEM), F.col(RATING)))).alias("items")
    )


def rating_groups(ratings: DataFrame) -> DataFrame:
    """Collapse repeated (user, movie, rating) rows into one row with ``copies``."""
    return kept_ratings(ratings).repartition(USER).groupBy(USER, ITEM, RATING).agg(
        F.count(F.lit(1)).alias("copies")
    )


# Distinct ratings of one user above which the user's pairs are formed in several slices.
SLICE_SIZE = 2048


def user_slices(rows: DataFrame, by: list[str], slice_size: int = SLICE_SIZE,
                tasks: int | None = None) -> tuple[DataFrame, DataFrame, Column]:
    """Both sides, named ``a`` and ``b``, and the keys of a join that pairs each user's rows.

    A user with more than ``slice_size`` rows is split into k slices. Side ``a`` has each row
    once, in a slice chosen by a hash of the columns ``by``; side ``b`` is copied into every
    slice, so each pair meets exactly once while the user's pairs are spread over k keys.
    The table of such users has at most rows / slice_size rows; the planner broadcasts it if
    it is small. With ``tasks`` both sides are dealt out to as many.
    """
    heavy = rows.groupBy(USER).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > slice_size)
    sliced = rows.join(heavy, USER, "left").withColumn(
        "_k", F.coalesce(F.ceil(F.col("_n") / F.lit(slice_size)), F.lit(1)).cast("int")
    )
    a = sliced.withColumn("_slice", F.pmod(F.xxhash64(*by), F.col("_k")).cast("int"))
    b = sliced.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)))
    if tasks is not None:
        a, b = (side.repartition(tasks, USER, "_slice") for side in (a, b))
    a, b = a.alias("a"), b.alias("b")
    return a, b, (F.col("a.user_id") == F.col("b.user_id")) & (F.col("a._slice") == F.col("b._slice"))


def pair_groups(ratings: DataFrame, slice_size: int = SLICE_SIZE) -> DataFrame:
    """Pair rows with multiplicity: (user_id, item_1, rating_1, item_2, rating_2, copies).

    The multiset of pair rows is each row repeated ``copies`` times. Each
    (user, item_1, rating_1, item_2, rating_2) appears once.
    """
    a, b, keys = user_slices(rating_groups(ratings), [ITEM, RATING], slice_size)
    same = (F.col("a.movie_id") == F.col("b.movie_id")) & (F.col("a.rating") == F.col("b.rating"))
    not_after = (F.col("a.movie_id") < F.col("b.movie_id")) | (
        (F.col("a.movie_id") == F.col("b.movie_id")) & (F.col("a.rating") <= F.col("b.rating"))
    )
    # One join covers both cases (different ratings, and a rating with its own copies).
    copies = F.when(
        same, F.col("a.copies") * (F.col("a.copies") - 1) / 2
    ).otherwise(F.col("a.copies") * F.col("b.copies")).cast("bigint")
    joined = a.join(b, keys & not_after)
    return joined.select(
        F.col("a.user_id").alias(USER),
        F.col("a.movie_id").alias("item_1"),
        F.col("a.rating").alias("rating_1"),
        F.col("b.movie_id").alias("item_2"),
        F.col("b.rating").alias("rating_2"),
        copies.alias("copies"),
    ).where(F.col("copies") > 0)


def co_rating_pairs(ratings: DataFrame) -> DataFrame:
    """Every pair row, flat: (user_id, item_1, item_2, rating_1, rating_2), repeats kept.

    A user with n kept rows contributes n(n-1)/2 rows.
    """
    pg = pair_groups(ratings)
    return pg.select(
        USER, "item_1", "item_2", "rating_1", "rating_2",
        F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_k"),
    ).drop("_k")


# Pairs that one task turns into rater lists, about.
TASK_PAIRS = 1_000_000

# Ranges of movie names by which the pairs of a popular movie can be dealt out.
NAME_RANGES = 256


def rater_lists(groups: DataFrame, movies: DataFrame, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Every pair of movies with the users who rated both: (item_1, item_2, raters), in pair order.

    ``groups`` has a row per user, movie and rating, with its ``copies``; ``movies`` names all
    movies, once or more. Each rating travels once, as item_1, together with all later ratings of
    its user, which takes a fraction of what the single pairs would. They are dealt out by ranges
    of item_1, in as many tasks as the number of pairs asks for. Movies travel as their numbers in
    order of name; their names, one row a movie, are broadcast to the finished lists. A movie with more pairs than
    fit a task has them dealt out by ranges of item_2 as well. ``raters`` is sorted by user and
    ratings, with repeats.
    """
    spark = groups.sparkSession
    names = movies.select(F.col(ITEM).cast("string").alias(ITEM)).where(F.col(ITEM).isNotNull()).distinct()
    names = stored(names, "movies")
    some = [r[0] for r in names.orderBy(F.xxhash64(ITEM)).limit(NAME_RANGES - 1).collect()]
    ranges, bounds = len(some) + 1, F.array(*map(F.lit, some)).cast("array<string>")
    place = F.size(F.filter(bounds, lambda b: b <= F.col(ITEM))).alias("place")
    places = stored(with_position(names, [ITEM], "number").select(ITEM, F.col("number").cast("int").alias("number"), place), "places")
    item = F.struct("number", RATING, F.col("copies").cast("int").alias("copies"), "place")
    histories = stored(
        groups.where(F.col(USER).isNotNull()).join(places, ITEM)
        .groupBy(USER).agg(F.sort_array(F.collect_list(item)).alias("items")), "histories")
    later = histories.select(F.posexplode("items.number").alias("pos", "item_1"), F.size("items").alias("n"))
    pairs = stored(later.groupBy("item_1").agg(F.sum(F.col("n") - F.col("pos")).alias("pairs")), "pairs")
    total = pairs.agg(F.sum("pairs")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // task_pairs)
    popular = pairs.where(F.col("pairs") > task_pairs).select("item_1", F.ceil(F.col("pairs") / task_pairs).alias("parts"))
    # A user with many ratings is handled in several tasks, each of which takes some as item_1.
    slices = F.ceil(F.size("items") / SLICE_SIZE).cast("int")
    sliced = histories.select("*", slices.alias("slices"), F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"))
    first = sliced.repartition(tasks, USER, "slice").select(
        USER, "items", "slices", "slice", F.posexplode("items").alias("pos", "first")
    ).where(F.col("pos") % F.col("slices") == F.col("slice"))
    # A rating with copies comes first among the later ones itself, as these pair with each other.
    rest = F.slice("items", F.col("pos") + F.when(F.col("first.copies") > 1, 1).otherwise(2), F.size("items"))
    sent = first.select(
        USER, F.col("first.number").alias("item_1"), F.col("first.rating").alias("rating_1"),
        F.col("first.copies").alias("copies_1"), rest.alias("rest"),
    ).where(F.size("rest") > 0).join(popular, "item_1", "left")
    part_of = lambda r: F.floor(r["place"] * F.least("parts", F.lit(ranges)) / ranges).cast("int")
    parts = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.array_distinct(F.transform("rest", part_of)))
    dealt = sent.withColumn("part", F.explode(parts)).withColumn(
        "rest", F.when(F.col("parts").isNull(), F.col("rest")).otherwise(F.filter("rest", lambda r: part_of(r) == F.col("part"))))
    met = dealt.select(
        USER, "item_1", "rating_1", "copies_1", "part", *[F.col(f"rest.{c}").alias(c) for c in ("number", RATING, "copies")]
    ).repartitionByRange(tasks, "item_1", "part").select(
        USER, "item_1", "rating_1", "copies_1", "part", F.explode(F.arrays_zip("number", RATING, "copies")).alias("second"))
    same = (F.col("item_1") == F.col("second.number")) & (F.col("rating_1") == F.col("second.rating"))
    copies = F.when(same, F.col("copies_1").cast("bigint") * (F.col("copies_1") - 1) / 2).otherwise(
        F.col("copies_1").cast("bigint") * F.col("second.copies")).cast("int")
    rater = F.struct(USER, "rating_1", F.col("second.rating").alias("rating_2"))
    repeated = met.select(
        "item_1", "part", F.col("second.number").alias("item_2"), F.explode(F.array_repeat(rater, copies)).alias("rater"))
    lists = repeated.groupBy("item_1", "part", "item_2").agg(F.sort_array(F.collect_list("rater")).alias("raters"))
    name_of = lambda c: F.broadcast(places.select(F.col("number").alias(c), F.col(ITEM).alias(f"{c}_name")))
    return (
        lists.join(name_of("item_1"), "item_1").join(name_of("item_2"), "item_2")
        .sortWithinPartitions("item_1", "part", "item_2")
        .select(F.col("item_1_name").alias("item_1"), F.col("item_2_name").alias("item_2"), "raters")
    )


def co_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (item_1, item_2) with a pair row; ``raters`` lists every pair row's
    (user_id, rating_1, rating_2), repeats kept, sorted by user_id, rating_1, rating_2."""
    return rater_lists(rating_groups(ratings), ratings)


def co_rating_counts(ratings: DataFrame) -> DataFrame:
    """Per (item_1, item_2): ``pair_rows`` and the distinct ``users`` behind them."""
    # With one row per user and movie each user gives a pair once, so the pairs need a
    # single aggregation, which is combined in each task before the shuffle.
    rated = kept_ratings(ratings).groupBy(USER, ITEM).agg(F.count(F.lit(1)).alias("copies"))
    a, b, keys = user_slices(rated, [ITEM])
    rows = F.when(
        F.col("a.movie_id") == F.col("b.movie_id"), F.col("a.copies") * (F.col("a.copies") - 1) / 2
    ).otherwise(F.col("a.copies") * F.col("b.copies")).cast("bigint")
    pairs = a.join(b, keys & (F.col("a.movie_id") <= F.col("b.movie_id"))).select(
        F.col("a.movie_id").alias("item_1"), F.col("b.movie_id").alias("item_2"), rows.alias("rows")
    )
    return pairs.where("rows > 0").groupBy("item_1", "item_2").agg(
        F.sum("rows").alias("pair_rows"), F.count(F.lit(1)).alias("users")
    )


def store_histories(histories: DataFrame, path: str) -> DataFrame:
    """Write the per-user history table as Parquet (fails if ``path`` exists); read it back."""
    histories.write.mode("errorifexists").parquet(path)
    return histories.sparkSession.read.parquet(path)


def histories_to_ratings(histories: DataFrame) -> DataFrame:
    """Flatten (user_id, items) back to (user_id, movie_id, rating) rows."""
    return histories.select(USER, F.explode("items").alias("i")).select(
        USER, F.col("i.movie_id").alias(ITEM), F.col("i.rating").alias(RATING)
    )

