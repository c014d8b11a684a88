"""Readers for the Parquet tables the jobs work on.

Every reader returns a lazy DataFrame; Catalyst prunes the columns each query uses and
pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("movies", "movie_ratings", "rating_lines", "links", "edge_lines", "route_requests")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def movie_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rating events: user_id, movie_id, rating, rated_at, ingested_at."""
    return read_table(spark, folder, "movie_ratings")


def movies(spark: SparkSession, folder: str) -> DataFrame:
    """The movie catalog: movie_id, title, genres."""
    return read_table(spark, folder, "movies")


def links(spark: SparkSession, folder: str) -> DataFrame:
    """The route network as typed edges: src, dst, weight (NULL declares vertices only)."""
    return read_table(spark, folder, "links")


def rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rating file lines: file_name, line_no, line."""
    return read_table(spark, folder, "rating_lines")


def edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed edge file lines: file_name, line_no, line."""
    return read_table(spark, folder, "edge_lines")


def route_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Start vertices asked for: request_id, source, requested_at."""
    return read_table(spark, folder, "route_requests")
