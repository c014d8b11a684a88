"""End-to-end batch jobs: landed files in, tables and ordered reports out.

``co_rating_job``: rating lines -> per-user history table (``<output>/job1``) -> co-rating
report, one text file in pair order (``<output>/job2``).
``shortest_path_job``: edge lines and a start vertex -> route report, one text file in
distance order.
Both quarantine invalid lines (``<output>/quarantine``) or, in strict mode, fail on the
first one; both refuse to run when the output location already exists.

Run from the command line, with the package on the Python path::

    python -m pairpath.plans.jobs co-ratings INPUT OUTPUT
    python -m pairpath.plans.jobs shortest-paths START INPUT OUTPUT

or submit this file to a cluster with the zipped package in ``--py-files``. INPUT is a
folder of text files, or a Parquet table of (file_name, line_no, line). With
``--quarantine`` as last argument invalid lines are set aside instead of failing the job.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairpath.functions.formatting import co_rating_line
from pairpath.functions.ordering import number_in_order
from pairpath.operators.paths import shortest_paths
from pairpath.operators.ratings import co_ratings, histories_to_ratings, store_histories, user_histories
from pairpath.plans.reports import write_lines, write_paths
from pairpath.session import configure
from pairpath.sources.lines import ingest_edge_lines, ingest_rating_lines, read_text_lines


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _require_new(spark: SparkSession, output: str) -> None:
    if path_exists(spark, output):
        raise FileExistsError(f"output location already exists: {output}")


def read_lines(spark: SparkSession, source) -> DataFrame:
    """Lines from a DataFrame, a Parquet table of lines (``*.parquet``) or text files."""
    if isinstance(source, DataFrame):
        return source.select("file_name", "line_no", "line")
    if str(source).rstrip("/").endswith(".parquet"):
        return spark.read.parquet(source).select("file_name", "line_no", "line")
    return read_text_lines(spark, source)


def ingest_ratings(spark: SparkSession, source, output: str, strict: bool = False) -> DataFrame:
    """Typed ratings table (``<output>/ratings``) and quarantine (``<output>/quarantine``)."""
    configure(spark)
    _require_new(spark, output)
    ratings, quarantine = ingest_rating_lines(read_lines(spark, source), strict=strict)
    ratings.write.parquet(f"{output}/ratings")
    quarantine.write.parquet(f"{output}/quarantine")
    return spark.read.parquet(f"{output}/ratings")


def ingest_edges(spark: SparkSession, source, output: str, strict: bool = False) -> DataFrame:
    """Typed edge table (``<output>/edges``) and quarantine (``<output>/quarantine``)."""
    configure(spark)
    _require_new(spark, output)
    edges, quarantine = ingest_edge_lines(read_lines(spark, source), strict=strict)
    edges.write.parquet(f"{output}/edges")
    quarantine.write.parquet(f"{output}/quarantine")
    return spark.read.parquet(f"{output}/edges")


def co_rating_job(spark: SparkSession, source, output: str, strict: bool = True,
                  sep: str = "\t") -> DataFrame:
    """Rating lines to history table and co-rating report; returns (item_1, item_2, line)."""
    configure(spark)
    _require_new(spark, output)
    ratings, quarantine = ingest_rating_lines(read_lines(spark, source), strict=strict)
    if not strict:
        quarantine.write.parquet(f"{output}/quarantine")
    stored = store_histories(user_histories(ratings), f"{output}/job1")
    co = co_ratings(histories_to_ratings(stored))
    lines = co.select(
        "item_1", "item_2", co_rating_line(F.col("item_1"), F.col("item_2"), F.col("raters"), sep).alias("line")
    )
    numbered = number_in_order(lines)
    write_lines(numbered, f"{output}/job2")
    return numbered.select("item_1", "item_2", "line")


def shortest_path_job(spark: SparkSession, start: str, source, output: str,
                      strict: bool = True) -> DataFrame:
    """Edge lines and a start vertex to the route report; returns (pos, line)."""
    configure(spark)
    _require_new(spark, output)
    edges, quarantine = ingest_edge_lines(read_lines(spark, source), strict=strict)
    if not strict:
        quarantine.write.parquet(f"{output}/quarantine")
    result = shortest_paths(edges.select("src", "dst", "weight"), start)
    return write_paths(result, f"{output}/report").select("pos", "line")


def main(argv: list[str]) -> int:
    strict = argv[-1:] != ["--quarantine"]
    match argv if strict else argv[:-1]:
        case ["co-ratings", source, output]:
            co_rating_job(_session(), source, output, strict)
        case ["shortest-paths", start, source, output]:
            shortest_path_job(_session(), start, source, output, strict)
        case _:
            print(__doc__, file=sys.stderr)
            return 2
    return 0


def _session() -> SparkSession:
    return SparkSession.builder.appName("pairpath").getOrCreate()


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
