"""Ratings in the order of time: periods of an unchanged opinion, and what is rated next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rating_periods(ratings: DataFrame) -> DataFrame:
    """Each user's opinion of each movie as periods that follow each other without gaps.

    Returns ``user_id``, ``movie_id``, ``period`` (from 1), ``rating``, ``valid_from`` and
    ``valid_to``, which the period excludes; it is NULL for the current one. Neighbouring equal
    ratings are one period. An unknown ``rated_at`` comes before all times. Of ratings given at
    the same time the one that arrived last counts, then the greater.
    """
    given = ratings.where("rating IS NOT NULL").groupBy("user_id", "movie_id", "rated_at").agg(
        F.max(F.struct("ingested_at", "rating"))["rating"].alias("rating"))
    in_time = Window.partitionBy("user_id", "movie_id").orderBy(F.asc_nulls_first("rated_at"))
    before = F.lag("rating").over(in_time)
    starts = given.withColumn("before", before).where("before IS NULL OR before <> rating")
    return starts.select(
        "user_id", "movie_id", F.row_number().over(in_time).alias("period"), "rating",
        F.col("rated_at").alias("valid_from"), F.lead("rated_at").over(in_time).alias("valid_to"),
    )


def next_movie_transitions(ratings: DataFrame) -> DataFrame:
    """``(movie_id, next_movie, users, share)``: what users rate directly after a movie.

    A user's movies stand in the order of their first dated rating, equal times by movie id.
    ``share`` is the part of those who rated any movie afterwards. A user's sequence and a
    movie's successors are bounded by the catalog.
    """
    first = ratings.where("rating IS NOT NULL AND rated_at IS NOT NULL").groupBy("user_id", "movie_id").agg(
        F.min("rated_at").alias("first"))
    sequence = Window.partitionBy("user_id").orderBy("first", "movie_id")
    steps = first.select("movie_id", F.lead("movie_id").over(sequence).alias("next_movie")).where("next_movie IS NOT NULL")
    users = steps.groupBy("movie_id", "next_movie").agg(F.count(F.lit(1)).alias("users"))
    every = F.sum("users").over(Window.partitionBy("movie_id"))
    return users.select("movie_id", "next_movie", "users", (F.col("users") / every).alias("share"))
