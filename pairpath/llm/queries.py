"""The corpus operators over a folder of Parquet tables, each with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairpath.llm import (
    decontaminate,
    exact_dedup,
    language_id,
    minhash_forest,
    near_dedup,
    packing,
    phrases,
    prefix_trie,
    privacy,
    sharding,
    token_counts,
    url_filter,
    warc,
)
from pairpath.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return exact_dedup.copy_groups(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id among its near copies.

    Fingerprints are made of three-word shingles and link at three differing bits or fewer.
    """
    groups = near_dedup.near_groups(_table(spark, folder, "documents"), distance=3, width=3)
    return groups.select("doc_id", "fingerprint", "component_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark words and items it contains.

    Phrases are 13 words long. ``items_sha256`` is a digest of the item ids, sorted as
    strings and joined by commas.
    """
    found = decontaminate.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"),
    )


def held_out(doc_id: str = "doc_id"):
    """The fifth of all documents that no language model learns from, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the documents that aren't held out."""
    docs = _table(spark, folder, "documents")
    languages = language_id.fit(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_id.identify(languages).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in windows of 2048 tokens, with a checksum of their ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size and exact token count, and whether it exceeds 512 tokens."""
    counts = token_counts.prefix_counts(
        _table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tables=False
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


URL_RULES = """
SELECT * FROM VALUES
    ('com', '/', 'allow'),
    ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'),
    ('net', '/fr/', 'block')
AS rules(host, path, verdict)
"""


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the URL rule that covers it and whether it may be used."""
    return url_filter.judge(_table(spark, folder, "pages"), spark.sql(URL_RULES))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place on 16 shards, and its shard if there were one more."""
    placed = sharding.place(_table(spark, folder, "documents"), sharding.tree_of(16), sharding.tree_of(17))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its WARC record says, after writing all pages and reading them back."""
    archives = scratch_path(spark, "warc")
    index = warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_records(index, archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts by kind and the places of all of it.

    Places are written ``kind:start:end`` and joined by commas; ``base_sha256`` is a digest of
    those found by their form alone.
    """
    found = privacy.private_spans(_table(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, privacy.KINDS))
    text = lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])
    joined = lambda spans: F.array_join(F.transform(spans, text), ",")
    base = F.filter("spans", lambda s: s["kind"] < privacy.KINDS.index("term"))
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")
    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(privacy.KINDS[:-1])]
    return found.select(
        "doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language, of phrases that occur 30 times or more."""
    return phrases.collocations(_table(spark, folder, "documents"))


def reopened(turns: DataFrame) -> DataFrame:
    """Turns of conversations whose openings are replaced, so that many share them.

    Of every twenty conversations by id, all take their first turns, 0 to 3 by a checksum of
    the id, from the first one, and go on with their own turns after as many. An opening that is
    absent or shorter leaves fewer turns, perhaps none.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "digest")
    opening = F.crc32(F.col("conv_id").cast("string")) % 4
    placed = turns.withColumn("place", F.row_number().over(order).cast("long"))
    own = placed.where(F.col("place") > opening).drop("turn").withColumnRenamed("place", "turn")
    first = (F.col("conv_id") - F.pmod("conv_id", F.lit(20))).alias("first_id")
    ids = turns.select("conv_id").distinct().select("conv_id", first, opening.alias("opening"))
    heads = placed.where("place <= 3 AND pmod(conv_id, 20) = 0").select(
        F.col("conv_id").alias("first_id"), F.col("place").alias("turn"), "digest", "words"
    )
    taken = ids.join(heads, "first_id").where("turn <= opening").select("conv_id", "digest", "words", "turn")
    present = ids.select("conv_id", F.lit(None).cast("binary").alias("digest"), F.lit(0).cast("long").alias("words"),
                         F.lit(0).cast("long").alias("turn"))
    return own.unionByName(taken).unionByName(present)


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all conversations, with shared openings put in."""
    return prefix_trie.prefix_nodes(reopened(prefix_trie.turn_digests(_table(spark, folder, "conversations"))))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among those that share four fifths of its shingles.

    Shingles have four words here.
    """
    found = minhash_forest.similar_groups(_table(spark, folder, "documents"), width=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
