"""A test of item-neighbourhood predictions on ratings that they can't know."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpath.functions.current import recency_key
from pairpath.operators.similarity import cosine_pairs
from pairpath.session import stored

log = logging.getLogger(__name__)


def hidden_and_known(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current ratings as two frames ``(user_id, movie_id, rating)``.

    The first has the latest one of each user with two or more, the second all others.
    """
    current = stored(
        ratings.where("rating IS NOT NULL").groupBy("user_id", "movie_id").agg(F.max(recency_key()).alias("w")), "backtest")
    order = F.struct("w.timed", "w.rated_at", "w.ingested_at", "movie_id")
    last = current.groupBy("user_id").agg(
        F.max(F.struct(order.alias("order"), F.col("w.rating").alias("rating"))).alias("last"), F.count(F.lit(1)).alias("n")
    ).where("n > 1").select("user_id", F.col("last.order.movie_id").alias("movie_id"), "last.rating")
    hidden = stored(last, "backtest")
    known = current.join(hidden, ["user_id", "movie_id"], "left_anti").select("user_id", "movie_id", "w.rating")
    return hidden, known


def recommendation_backtest(ratings: DataFrame) -> DataFrame:
    """Hide each user's latest rating and predict it: ``(user_id, movie_id, rating, predicted)``.

    A prediction is the mean of the user's known ratings, weighted by the cosine similarity of
    their movies to the hidden one over known ratings alone; only positive similarities of
    movies with two common raters count, and without any there is none. The mean absolute
    error is logged.
    """
    hidden, known = hidden_and_known(ratings)
    known = stored(known, "backtest")
    similar = cosine_pairs(known, min_common=2).where("cosine > 0")
    wanted = hidden.select("user_id", F.col("movie_id").alias("hidden")).join(known, "user_id").select(
        "user_id", "rating", F.least("hidden", "movie_id").alias("item_1"), F.greatest("hidden", "movie_id").alias("item_2"))
    predicted = wanted.join(similar, ["item_1", "item_2"]).groupBy("user_id").agg(
        (F.sum(F.col("cosine") * F.col("rating")) / F.sum("cosine")).alias("predicted"))
    result = stored(hidden.join(predicted, "user_id", "left").select("user_id", "movie_id", "rating", "predicted"), "backtest")
    log.info("mean absolute error of predicted ratings: %s", mean_absolute_error(result))
    return result


def mean_absolute_error(backtest: DataFrame) -> float | None:
    """The mean distance of predictions from the truth; None if there are no predictions."""
    return backtest.agg(F.avg(F.abs(F.col("predicted") - F.col("rating")))).first()[0]
