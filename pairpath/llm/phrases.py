"""Collocations: phrases whose words occur together more often than apart.

Counting is done on a prefix-free parse of the corpus instead of the corpus itself. A text
is cut wherever a window of three tokens has a certain hash, and every chunk goes on to the
end of the window that ends it. Equal passages are therefore cut alike wherever they stand,
and fall into equal chunks; a dictionary holds each distinct chunk once with the number of
its occurrences. A phrase is counted where its first word lies outside the chunk's closing
window, weighted by the chunk's number, so each occurrence in the corpus counts once.

A frequent phrase consists of frequent words and frequent shorter phrases. Each pass over
the dictionary therefore looks only at phrases whose parts the pass before found frequent,
as told by a bitmap of fixed size. The bitmap may let others through, which the exact
counts then remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pairpath.llm.bitmaps import BITS, holds, shared_bitmap
from pairpath.llm.tables import gathered, slices, staged, utf8

LONGEST = 4

# Tokens that a chunk shares with the next one: all that a phrase has after its first word.
OVERLAP = LONGEST - 1

# On average one window in so many starts a chunk; longer chunks are cut after MOST tokens.
SPACING = 32
MOST = 4096

# A-Z become a-z, and all characters that end a piece become the token ".".
_PLAIN = bytes(46 if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_WEIGHTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def chunks(text: bytes) -> Iterator[tuple[bytes, bool]]:
    """The chunks of a UTF-8 text, each with a mark if it is the last.

    Tokens are joined by spaces; the last chunk has no closing window.
    """
    tokens = text.translate(_PLAIN).replace(b".", b" . ").split()
    n = len(tokens)
    if not n:
        return
    hashes = np.fromiter(map(crc32, tokens), np.uint64, n)
    windows = sum(hashes[i:max(0, n - OVERLAP + 1 + i)] * _WEIGHTS[i] for i in range(OVERLAP)) if n >= OVERLAP else hashes[:0]
    starts = np.flatnonzero((windows >> np.uint64(40)) % np.uint64(SPACING) == 0).tolist()
    if not starts or starts[0]:
        starts.insert(0, 0)
    ends = [*starts[1:], n - OVERLAP + 1]
    cuts = [at for a, b in zip(starts, ends) for at in range(a, max(a + 1, b), MOST)]
    for a, b in zip(cuts, cuts[1:]):
        yield b" ".join(tokens[a:b + OVERLAP]), False
    yield b" ".join(tokens[cuts[-1]:]), True


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "bytes"):
        row, words, last = [], [], []
        for i, text in enumerate(batch.column("bytes").to_pylist()):
            for chunk, final in chunks(text):
                row.append(i)
                words.append(chunk)
                last.append(final)
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang").take(pa.array(row, pa.int64())), pa.array(words, pa.binary()), pa.array(last, pa.bool_())],
            names=["lang", "words", "last"],
        )


def _cells(lang: np.ndarray, *words: np.ndarray) -> np.ndarray:
    """Bitmap cells of phrases of one or two words, from the hashes of language and words."""
    mixed = lang >> np.uint64(38)
    for i, word in enumerate(words):
        mixed = mixed ^ (word >> np.uint64(20 * i))
    return mixed & np.uint64(BITS - 1)


def _cell_of(size: int):
    """The same cells as a column over ``lang`` and ``phrase``."""
    words = F.split("phrase", " ")
    mixed = F.shiftrightunsigned(F.xxhash64("lang"), 38)
    for i in range(size):
        mixed = mixed.bitwiseXOR(F.shiftrightunsigned(F.xxhash64(F.get(words, F.lit(i))), 20 * i))
    return mixed.bitwiseAND(F.lit(BITS - 1))


def _hashes(values: pa.Array) -> np.ndarray:
    return np.array([xxh64_intdigest(v, 42) for v in values.cast(pa.binary()).to_pylist()], np.uint64)


def _counts(sizes: tuple[int, ...], known: int = 0, bitmap=None):
    """Count the phrases of ``sizes`` words whose parts of ``known`` words are in ``bitmap``.

    For single words the number of all words of a language is added, as phrase "".
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches, "words"):
            lists = pc.split_pattern(table["words"].combine_chunks().cast(pa.string(), safe=False), " ")
            coded = lists.flatten().dictionary_encode()
            ids, vocabulary = coded.indices.to_numpy().astype(np.int64), coded.dictionary
            lengths = np.diff(lists.offsets.to_numpy())
            spread = lambda values: np.repeat(values, lengths)
            left = spread(lists.offsets.to_numpy()[1:]) - np.arange(len(ids))
            owned = left > spread(np.where(table["last"].to_numpy(), 0, OVERLAP))
            langs = table["lang"].combine_chunks().dictionary_encode()
            lang = spread(langs.indices.to_numpy().astype(np.int64))
            times = spread(table["times"].to_numpy())
            is_word = pc.not_equal(vocabulary, ".").to_numpy(zero_copy_only=False)[ids]

            met = is_word
            if known:
                word, tongue = _hashes(vocabulary)[ids], _hashes(langs.dictionary)[lang]
                parts = [word[i:len(word) - known + 1 + i] for i in range(known)]
                met = np.zeros(len(ids), bool)
                met[:len(parts[0])] = holds(bitmap.value, _cells(tongue[:len(parts[0])], *parts))
                for i in range(known):
                    met[:len(ids) - i] &= is_word[i:]
            for size in sizes:
                fits = owned & (left >= size)
                for i in range(size - max(known, 1) + 1):
                    fits[:len(ids) - i] &= met[i:]
                at = np.flatnonzero(fits)
                code, top = lang[at], len(langs.dictionary)
                for i in range(size):
                    if top * len(vocabulary) >= 1 << 62:
                        seen, code = np.unique(code, return_inverse=True)
                        top = len(seen)
                    code, top = code * len(vocabulary) + ids[at + i], top * len(vocabulary)
                _, first, group = np.unique(code, return_index=True, return_inverse=True)
                # Sums of a batch stay far below 2^53, up to which floats count exactly.
                total = np.bincount(group, times[at], len(first)).astype(np.int64)
                example = at[first]
                phrase = pc.binary_join_element_wise(*[vocabulary.take(pa.array(ids[example + i])) for i in range(size)], " ")
                yield _batch(langs.dictionary.take(pa.array(lang[example])), phrase, size, total)
                if size == 1:
                    every = np.bincount(lang[at], times[at], len(langs.dictionary)).astype(np.int64)
                    yield _batch(langs.dictionary, pa.array([""] * len(every), pa.string()), 0, every)

    return run


def _batch(lang: pa.Array, phrase: pa.Array, size: int, times: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [lang, phrase, pa.array(np.full(len(times), size, np.int32)), pa.array(times)],
        names=["lang", "phrase", "size", "times"],
    )


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``(lang, phrase, size, times)``: every phrase of up to four words found ``least`` times.

    Phrase "" of size 0 stands for all words of the language.
    """
    parsed = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), utf8("text").alias("bytes"))
    dictionary = staged(
        parsed.mapInArrow(_parse, "lang string, words binary, last boolean")
        .groupBy("lang", "words", "last").agg(F.count(F.lit(1)).alias("times")),
        "phrase-chunks",
    )

    def count(*args) -> DataFrame:
        found = dictionary.mapInArrow(_counts(*args), "lang string, phrase string, size int, times long")
        total = found.groupBy("lang", "phrase", "size").agg(F.sum("times").alias("times"))
        return staged(total.where((F.col("times") >= least) | (F.col("size") == 0)), "phrase-counts")

    words = count((1,))
    pairs = count((2,), 1, shared_bitmap(words.where("size = 1").select(_cell_of(1).alias("cell"))))
    longer = count((3, 4), 2, shared_bitmap(pairs.select(_cell_of(2).alias("cell"))))
    return words.unionByName(pairs).unionByName(longer)


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, absorbed: int = 80) -> DataFrame:
    """Each language's ``most`` strongest phrases of two to four words.

    ``docs`` needs ``lang`` (null: ``und``) and ``text`` (null: empty). A-Z count as a-z;
    words end at spaces and tabs, and phrases don't cross line breaks or any of ``.,;:!?``.
    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences, ``least`` or more), ``l``
    and ``r`` (those of its two parts), ``n`` (all words of the language) and ``score``: a
    million times the Dice coefficient of the parts, rounded down, for the cut where it is
    lowest. Phrases that stand inside a longer one in ``absorbed`` per cent of their
    occurrences are left out. Ties go to the more frequent phrase, then by bytes. Documents
    without words add nothing, and an empty table gives no rows.
    """
    counts = phrase_counts(docs, least)
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    phrases = counts.where("size >= 2").withColumnRenamed("times", "a")
    cut = phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "lang", "phrase", "a", "k", part(1, F.col("k")).alias("head"),
        part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"),
    )
    named = lambda name, times: counts.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("times").alias(times))
    score = F.expr("CAST(a AS DECIMAL(19)) * 2000000 div (CAST(l AS DECIMAL(19)) + r)")
    scored = (
        cut.join(named("head", "l"), ["lang", "head"]).join(named("rest", "r"), ["lang", "rest"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    inner = F.expr("""flatten(transform(sequence(2, size - 1), m ->
        transform(sequence(1, size - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' '))))""")
    within = (
        phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    )
    alone = scored.join(within, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.expr("CAST(longer AS DECIMAL(19)) * 100") < F.expr("CAST(a AS DECIMAL(19))") * absorbed)
    )
    totals = counts.where("size = 0").select("lang", F.col("times").alias("n"))
    flat = alone.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = flat.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
