"""Hidden ratings influence no prediction, and the error is the mean distance from the truth."""

from __future__ import annotations

import datetime as dt

from pairpath.operators.backtest import mean_absolute_error, recommendation_backtest

SCHEMA = "user_id string, movie_id string, rating int, rated_at timestamp, ingested_at timestamp"


def test_predictions_come_from_known_ratings_alone(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    known = [("a", "m1", 4), ("a", "m2", 8), ("b", "m1", 2), ("b", "m2", 4), ("c", "m1", 6)]
    last = [("a", "m9", 1), ("b", "m8", 1), ("c", "m2", 9), ("d", "m1", 5)]
    rows = [(u, m, r, day(1), day(1)) for u, m, r in known] + [(u, m, r, day(2), day(2)) for u, m, r in last]
    result = recommendation_backtest(spark.createDataFrame(rows, SCHEMA))
    got = {r.user_id: (r.movie_id, r.rating, r.predicted and round(r.predicted, 9)) for r in result.collect()}
    # Only m1 and m2 have two common raters, so c's hidden m2 is predicted from m1 alone.
    assert got == {"a": ("m9", 1, None), "b": ("m8", 1, None), "c": ("m2", 9, 6.0)}
    assert round(mean_absolute_error(result), 9) == 3.0
    changed = [(u, m, 0 if (u, m) == ("c", "m2") else r, *times) for u, m, r, *times in rows]
    again = {r.user_id: r.predicted for r in recommendation_backtest(spark.createDataFrame(changed, SCHEMA)).collect()}
    assert round(again["c"], 9) == 6.0
