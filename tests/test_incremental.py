"""Upserts and incremental co-ratings equal a rebuild, whatever the batches and stops."""

from __future__ import annotations

import os

import pytest

from pairpath.operators import ratings as R
from pairpath.plans import incremental as inc

CUTS = ["2024-06-01 00:00:00", "2025-06-01 00:00:00", "2026-06-01 00:00:00"]


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def ratings(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "odd", "movie_ratings.parquet"))


def file_lines(spark, *files):
    """Made-up rating lines: each file has one user who rates one more movie."""
    rows = [(f"part-{i}", 1, f"u::m{i}::{i}") for i in files]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_histories_with_other_cuts_and_later_rows(spark, ratings, out_dir):
    path = os.path.join(out_dir, "histories")
    early = ratings.where("ingested_at < '2025-02-01'")
    assert same(inc.histories_upsert(spark, early, path, CUTS), R.user_histories(early))
    # The next run cuts elsewhere and finds new rows in what was the last, open batch.
    got = inc.histories_upsert(spark, ratings, path, ["2025-01-01 00:00:00", "2025-09-01 00:00:00"])
    assert same(got, R.user_histories(ratings))
    assert same(inc.histories_upsert(spark, ratings, path, []), R.user_histories(ratings))


def test_a_file_that_lands_later_and_another_batch_size(spark, out_dir):
    path = os.path.join(out_dir, "later")
    assert inc.co_rating_incremental(spark, file_lines(spark, 1, 2, 4), path, files_per_batch=2).count() == 3
    # Four movies of one user make six pairs; the new file's name comes between the old ones.
    got = inc.co_rating_incremental(spark, file_lines(spark, 1, 2, 3, 4), path, files_per_batch=3)
    assert got.count() == 6
    pair = got.where("item_1 = 'm2' AND item_2 = 'm3'").first()
    assert [tuple(r) for r in pair.raters] == [("u", 2, 3)]
