"""Results worked out by hand on a few ratings and edges."""

from __future__ import annotations

import pytest

from pairpath.operators import approx, graph, ratings as R

RATINGS = """
    SELECT user, movie, rating, timestamp(rated) AS rated_at, timestamp '2025-01-09' AS ingested_at FROM VALUES
        ('u1', '007', 5, '2025-01-01'), ('u1', '007', 8, '2025-01-02'), ('u1', '9', 3, '2025-01-01'),
        ('u2', '007', 6, '2025-01-01'), ('u2', '9', 7, '2025-01-01'), ('u2', '7', NULL, '2025-01-01'),
        ('u3', '7', 1, NULL), ('u3', '9', 2, '2025-01-01'), ('u3', '0', 4, '2025-01-01')
    AS ratings(user, movie, rating, rated)
"""


@pytest.fixture(scope="module")
def few(spark):
    return spark.sql(RATINGS).withColumnsRenamed({"user": "user_id", "movie": "movie_id"})


def test_top_pairs_are_ranked_by_users_then_ids(few):
    got = [tuple(r) for r in approx.approx_top_co_rated_pairs(few, top=2).orderBy("rank").collect()]
    assert got == [(1, "007", "9", 2.0), (2, "0", "7", 1.0)]


def test_histories_are_stored_once(few, out_dir):
    stored = R.store_histories(R.user_histories(few), f"{out_dir}/histories")
    got = {r.user_id: [tuple(i) for i in r["items"]] for r in stored.collect()}
    assert got == {
        "u1": [("007", 5), ("007", 8), ("9", 3)], "u2": [("007", 6), ("9", 7)], "u3": [("0", 4), ("7", 1), ("9", 2)],
    }
    with pytest.raises(Exception, match="(?i)already exists"):
        R.store_histories(R.user_histories(few), f"{out_dir}/histories")


def test_adjacency_keeps_repeats_loops_and_lone_vertices(spark):
    links = spark.createDataFrame(
        [("A", "B", 2), ("A", "B", 2), ("A", "A", 1), ("B", "A", 3), ("C", "D", None)],
        "src string, dst string, weight bigint",
    )
    got = {r.node: [tuple(n) for n in r.neighbors] for r in graph.adjacency_lists(links).collect()}
    assert got == {"A": [("A", 1), ("B", 2), ("B", 2)], "B": [("A", 3)], "C": [], "D": []}
