"""One very heavy user's pairs are formed in slices and stay exact."""

from __future__ import annotations
from pairpath.operators.ratings import co_rating_counts


def test_counts_by_hand(spark):
    """User 1 rated A twice and B three times: one self-pair of A, three of B, six of A and B."""
    rows = [("1", "A", 5), ("1", "A", 5), ("1", "B", 1), ("1", "B", 2), ("1", "B", 2), ("2", "A", 3), ("2", "B", 4), ("3", "A", None)]
    rated = spark.createDataFrame(rows, "user_id string, movie_id string, rating int")
    assert {tuple(r) for r in co_rating_counts(rated).collect()} == {("A", "A", 1, 1), ("B", "B", 3, 1), ("A", "B", 7, 2)}
