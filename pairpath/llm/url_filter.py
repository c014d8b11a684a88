"""Allow and block lists for URLs, held in cascades of Bloom filters.

A Bloom filter of the listed keys also passes some keys that aren't listed. As the corpus
is known, its false positives can be found and put into a second filter, the listed keys
that this one passes wrongly into a third, and so on until none is left. Together the
levels answer exactly for every key of the corpus, in a few bits per listed key, and URLs
are judged where they are read, without a join.

A rule is a host and the start of a path, like ``example.com/en/``. It covers the host and
its subdomains. Only as many keys per URL are looked up as the rules have shapes (labels in
the host and length of the path).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairpath.llm.tables import staged

BITS_PER_KEY = 5
HASHES = 3

# Listed keys that one pass over the URLs can hold; a longer list takes more passes.
PASS_KEYS = 10_000_000


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to the path, A-Z in lower case; else empty."""
    after = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(after, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """What follows the host up to a query or fragment; else empty."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _places(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def _level(keys: DataFrame, count: int, level: int):
    """A Bloom filter of ``keys(key)`` as a function from a key to whether it passes."""
    bits = 64 * max(1, -(-count * BITS_PER_KEY // 64))
    places = keys.select(F.explode(F.array(*_places(F.col("key"), level, bits))).alias("bit"))
    words = places.groupBy((F.col("bit") / 64).cast("int").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT)))").alias("set")
    )
    held = {r["word"]: r["set"] for r in words.collect()}
    # One constant, folded into an array before the query runs.
    table = F.split(F.lit(",".join(str(held.get(i, 0)) for i in range(bits // 64))), ",").cast("array<bigint>")

    def passes(key: Column) -> Column:
        result = F.lit(True)
        for place in _places(key, level, bits):
            word = F.get(table, (place / 64).cast("int"))
            result &= F.call_function("getbit", word, (place % 64).cast("int")) == 1
        return result

    return passes


def cascade(listed: DataFrame, universe: DataFrame):
    """Exact membership in ``listed(key)`` for every key of ``universe(key)``.

    Returns a function from a key column to a boolean column. An empty list has no members.
    """
    inside, levels = staged(listed.select("key").distinct(), "listed-keys"), []
    outside = None
    while (count := inside.count()) > 0:
        passes = _level(inside, count, len(levels))
        levels.append(passes)
        # Those of the other side that pass must be taken back by the next level.
        wrong = (universe if outside is None else outside).where(passes(F.col("key")))
        if outside is None:
            wrong = wrong.select("key").distinct().join(inside, "key", "left_anti")
        inside, outside = staged(wrong, "false-positives"), inside

    def member(key: Column) -> Column:
        answer = F.lit(len(levels) % 2 == 1)
        for i in range(len(levels) - 1, -1, -1):
            answer = F.when(levels[i](key), answer).otherwise(F.lit(i % 2 == 1))
        return answer

    return member


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The longest rule that covers each URL of ``pages(page_id, url)``, and its verdict.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``); a rule that is
    on both lists blocks. Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``;
    a URL that no rule covers is on no list and gets ``default``. Null URLs and those without
    ``://`` have an empty host and path.
    """
    shapes = [tuple(r) for r in rules.select(F.size(F.split("host", r"\.")), F.length("path")).distinct().collect()]
    keys = [F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)) for labels, length in shapes]
    result = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    result = result.withColumn("found", F.lit(None).cast("struct<length:int,rule:string,verdict:string>"))
    passes = max(1, -(-rules.count() // PASS_KEYS))
    for i in range(passes if shapes else 0):
        universe = result.select(F.explode(F.array(*keys)).alias("key"))
        found = [F.col("found")]
        for verdict in ("allow", "block"):
            listed = rules.where(F.col("verdict") == verdict).select(F.concat("host", "path").alias("key"))
            member = cascade(listed.where(F.pmod(F.xxhash64("key"), F.lit(passes)) == i), universe)
            found += [
                F.when(member(k), F.struct(F.length(k).alias("length"), k.alias("rule"), F.lit(verdict).alias("verdict")))
                for k in keys
            ]
        result = result.withColumn("found", F.greatest(*found))
        if passes > 1:
            result = staged(result, "judged-urls")
    return result.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
    )
