"""Co-rating pairs, lists, counts and report lines on small hand-made inputs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pairpath.operators import ratings as R

SCHEMA = "user_id string, movie_id string, rating int"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def lines_of(df):
    return [r.line for r in df.orderBy("pos").collect()]


def test_exact_copies_multiply(spark):
    # Three identical rows give three self-pairs; each pairs with the other movie once.
    rows = [("U1", "A", 4)] * 3 + [("U1", "B", 1), (None, "A", 1), ("U2", "A", None)]
    pairs = R.co_rating_pairs(frame(spark, rows).where(F.col("user_id").isNotNull()))
    got = sorted(tuple(r) for r in pairs.collect())
    assert got == sorted([("U1", "A", "A", 4, 4)] * 3 + [("U1", "A", "B", 4, 1)] * 3)
    counts = {(r.item_1, r.item_2): (r.pair_rows, r.users)
              for r in R.co_rating_counts(frame(spark, rows).where(F.col("user_id").isNotNull())).collect()}
    assert counts == {("A", "A"): (3, 1), ("A", "B"): (3, 1)}


def test_pair_count_is_sum_of_n_choose_2(spark, data_dir):
    ratings = spark.read.parquet(os.path.join(data_dir, "sf0.001", "movie_ratings.parquet"))
    n = ratings.where("rating IS NOT NULL").groupBy("user_id").count()
    expected = n.select(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0]
    pairs = R.co_rating_pairs(ratings)
    assert pairs.count() == expected
    assert pairs.where(F.col("item_1") > F.col("item_2")).count() == 0


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    ratings = spark.read.parquet(os.path.join(data_dir, "sf0.001", "movie_ratings.parquet"))
    a = R.co_ratings(ratings)
    b = R.co_ratings(ratings.repartition(7).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_history_sorted_with_repeats(spark):
    rows = [("U1", "M2", 3), ("U1", "M10", 1), ("U1", "M2", 3), ("U2", "M1", None)]
    h = {r.user_id: [tuple(i) for i in r.items] for r in R.user_histories(frame(spark, rows)).collect()}
    assert h == {"U1": [("M10", 1), ("M2", 3), ("M2", 3)]}


def test_salted_heavy_users_give_the_same_pairs(spark, data_dir):
    ratings = spark.read.parquet(os.path.join(data_dir, "odd", "movie_ratings.parquet"))
    # A tiny slice size salts almost every user into several slices.
    salted = R.pair_groups(ratings, slice_size=3)
    plain = R.pair_groups(ratings, slice_size=10**9)
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_lists_come_in_pair_order_however_they_are_dealt_out(spark):
    """Movie m00 has more pairs than one task takes, so its pairs are spread over several."""
    rows = [(f"u{u}", f"m{m:02d}", (u + m) % 10) for u in range(12) for m in range(0, 30, 1 + u % 3)]
    groups = R.rating_groups(frame(spark, rows + rows[:5]))
    result = R.rater_lists(groups, frame(spark, rows), task_pairs=40)
    got = [(r.item_1, r.item_2, [tuple(x) for x in r.raters]) for r in result.collect()]
    want = {}
    for user in {r[0] for r in rows}:
        own = sorted(r[1:] for r in rows + rows[:5] if r[0] == user)
        for i, (a, x) in enumerate(own):
            for b, y in own[i + 1:]:
                want.setdefault((a, b), []).append((user, x, y))
    assert got == [(*pair, sorted(raters)) for pair, raters in sorted(want.items())]
    tasks = {r.p for r in result.select("item_1", F.spark_partition_id().alias("p")).collect() if r.item_1 == "m00"}
    assert len(tasks) > 1


def test_movies_travel_as_numbers(spark, monkeypatch):
    rows = [("u1", "é", 1), ("u1", "10", 2), ("u1", "9", 3), ("u2", "9", 4), ("u2", "é", 5)]
    store, kept = R.stored, {}
    monkeypatch.setattr(R, "stored", lambda df, name: kept.setdefault(name, store(df, name)))
    got = [(r.item_1, r.item_2, [tuple(x) for x in r.raters]) for r in R.co_ratings(frame(spark, rows)).collect()]
    assert got == [("10", "9", [("u1", 2, 3)]), ("10", "é", [("u1", 2, 1)]), ("9", "é", [("u1", 3, 1), ("u2", 4, 5)])]
    assert "string" not in kept["histories"].schema["items"].dataType.simpleString()
