"""Sketches, sampling and the rating model meet their stated error bounds."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from pairpath.operators import approx


@pytest.fixture(scope="module")
def ratings(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "movie_ratings.parquet"))


def test_distinct_raters_within_bound(ratings):
    exact = ratings.where("rating IS NOT NULL").groupBy("movie_id").agg(
        F.countDistinct("user_id").alias("n"))
    est = approx.approx_distinct_raters(ratings)
    for r in exact.join(est, "movie_id", "full").collect():
        assert abs(r.estimated_users - r.n) <= max(1.0, 0.05 * r.n)


def test_quantiles_within_rank_error(ratings):
    got = {r.movie_id: (r.p50, r.p90) for r in approx.approx_rating_quantiles(ratings).collect()}
    values = {}
    for r in ratings.where("rating IS NOT NULL").select("movie_id", "rating").collect():
        values.setdefault(r.movie_id, []).append(r.rating)
    assert set(got) == set(values)
    for movie, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, v in zip((0.5, 0.9), got[movie]):
            target = math.ceil(q * n)
            first = vals.index(v) + 1
            last = n - vals[::-1].index(v)
            assert first - 0.01 * n <= target <= last + 0.01 * n


def test_stratified_sample_bounds(ratings):
    a = approx.stratified_rating_sample(ratings, fraction=0.1, seed=5)
    b = approx.stratified_rating_sample(ratings, fraction=0.1, seed=5)
    assert a.exceptAll(b).count() == 0
    n = ratings.groupBy("movie_id").count()
    k = a.groupBy("movie_id").agg(F.count(F.lit(1)).alias("k"))
    for r in n.join(k, "movie_id", "left").collect():
        got = r.k or 0
        assert got >= 1
        assert abs(got - 0.1 * r["count"]) <= 3 * math.sqrt(r["count"] * 0.09) + 1
    assert a.exceptAll(ratings).count() == 0
