"""From raw documents to training windows: the corpus stages in order.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the Parquet tables, and
returns what it keeps of ``docs`` with all columns; the last returns packed pieces.
``run`` writes every stage's result under the session's checkpoint folder and reads it
back, so a later stage never repeats an earlier one.

The language model learns from the documents at hand, so a table with no language labels
at all leaves nothing to recognise and no document passes the first stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pairpath.llm import decontaminate, exact_dedup, language_id, near_dedup, packing
from pairpath.llm.tables import staged


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose text is close to a language the labelled documents are in."""
    return language_id.in_known_language(docs, language_id.fit(docs))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with the same text, the one with the largest id."""
    return exact_dedup.without_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    return near_dedup.without_near_copies(docs, distance=3, width=3)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that benchmark passages cover to a twentieth or more."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def training_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into windows of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("known language", known_language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_passages),
    ("training windows", training_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
