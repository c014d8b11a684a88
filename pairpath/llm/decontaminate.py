"""Removal of benchmark passages from training text, found by FM-indexes.

Each group of documents that a task reads, a shard of some megabytes, is turned into word
numbers and indexed (see ``fm_index``). All benchmark phrases are then searched in the
index backwards, their occurrences located, and overlapping ones merged into spans. No
text leaves its task.

Words outside the benchmarks' vocabulary can't be part of a match, so all of them count as
one separator, and stretches of known words too short for any phrase stay out of the index.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpath.llm.fm_index import FMIndex
from pairpath.llm.tables import broadcast_if_small, packed, slices, staged, text_of, utf8

WINDOW = 13

# Benchmark text that is searched in one pass; more takes further passes.
BLOCK_BYTES = 32 << 20

# In UTF-8, words are runs of digits, letters a-z and bytes above 127; A-Z become a-z.
_WORD = b"[0-9a-z\x80-\xff]+"
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isdigit() or 97 <= b <= 122 else 32 for b in range(256)
)

_FOUND = (
    "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"
)


class Phrases:
    """All windows of consecutive words of the benchmark items, by length."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            # 1 is the separator.
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 2) for w in text.translate(_PLAIN).split()]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners[tuple(words[i:i + window])].update([item] if item is not None else [])
        self.by_length = {
            n: (np.array(rows, np.int64), [sorted(owners[r]) for r in rows])
            for n in sorted({len(w) for w in owners})
            for rows in [[w for w in owners if len(w) == n]]
        }


def _find(phrases: Phrases, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
    """Word counts of the texts, a mark for each word inside an occurrence, and the items."""
    counts, numbers = np.zeros(len(texts), np.int64), []
    for i, text in enumerate(texts):
        words = text.translate(_PLAIN).split()
        counts[i] = len(words)
        numbers.append(np.fromiter(map(phrases.vocabulary.get, words, repeat(1)), np.int64, len(words)))
        numbers.append(np.ones(1, np.int64))
    words = np.concatenate(numbers)
    starts = np.cumsum(counts + 1) - counts - 1
    marks, items = np.zeros(len(words) + 1, np.int64), [set() for _ in texts]
    if phrases.by_length:
        edges = np.flatnonzero(np.diff(words > 1, prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        long = last - first >= min(phrases.by_length)
        # Each stretch keeps the separator behind it.
        sizes = last[long] - first[long] + 1
        place = np.arange(sizes.sum()) + np.repeat(first[long] - np.cumsum(sizes) + sizes, sizes)
        if len(place):
            index = FMIndex(words[place])
            for length, (windows, owners) in phrases.by_length.items():
                rows, found = index.find(windows)
                np.add.at(marks, place[found], 1)
                np.add.at(marks, place[found] + length, -1)
                documents = np.searchsorted(starts, place[found], side="right") - 1
                for document, row in set(zip(documents.tolist(), rows.tolist())):
                    items[document].update(owners[row])
    return counts, np.cumsum(marks[:-1]) > 0, items


def _spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Character spans of the runs of marked words."""
    places = [m.span() for m in re.finditer(_WORD, text.translate(_PLAIN))]
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    at = lambda offset: len(text[:offset].decode("utf-8", "replace"))
    return [{"start": at(places[a][0]), "end": at(places[b - 1][1])} for a, b in zip(edges[::2], edges[1::2])]


def _merged(old: list[dict[str, int]], new: list[dict[str, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for span in sorted(old + new, key=lambda s: s["start"]):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def _hits(text: bytes, spans: list[dict[str, int]]) -> int:
    whole = text.decode("utf-8", "replace")
    return sum(len(whole[s["start"]:s["end"]].encode().translate(_PLAIN).split()) for s in spans)


def _search(phrases: Phrases, again: bool):
    """Add what ``phrases`` hit to each row's result; ``again`` keeps the result of earlier passes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bytes"):
            texts = batch.column("bytes").to_pylist()
            counts, marks, items = _find(phrases, texts)
            starts = np.cumsum(counts + 1) - counts - 1
            hits = np.add.reduceat(marks, starts, dtype=np.int64)
            spans = [
                _spans(texts[i], marks[starts[i]:starts[i] + counts[i]]) if hits[i] else [] for i in range(len(texts))
            ]
            if again:
                spans = [_merged(a, b) for a, b in zip(batch.column("spans").to_pylist(), spans)]
                items = [set(a) | b for a, b in zip(batch.column("items").to_pylist(), items)]
                hits = [_hits(t, s) for t, s in zip(texts, spans)]
            result = [
                pa.array(counts), pa.array(hits, pa.int64()),
                pa.array([sorted(i) for i in items], pa.list_(pa.string())),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ]
            names = ["n_words", "n_hit", "items", "spans"]
            rest = [c for c in batch.schema.names if c not in names]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *result], names=[*rest, *names])

    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each document shares with benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``.
    Any ``window`` consecutive words of an item, or all words of a shorter one, are a
    phrase. Returns per document ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words
    inside any occurrence), ``items`` (distinct ids, sorted as strings) and ``spans``
    (merged, in characters). Null texts have no words and items without words no phrase;
    items with a null id mark words but aren't listed. Without any item nothing is hit.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), utf8("text").alias("bytes"))
    total = items.agg(F.coalesce(F.sum(F.octet_length("bytes")), F.lit(0))).first()[0]
    passes = max(1, -(-total // BLOCK_BYTES))
    part = F.pmod(F.xxhash64("bytes"), F.lit(passes))
    result = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text_of("text")).alias("text_hash"),
        utf8("text").alias("bytes"),
    )
    for i in range(passes):
        phrases = Phrases([tuple(r) for r in items.where(part == i).collect()], window)
        keep = "doc_id long, text_hash long, bytes binary, "
        result = result.mapInArrow(_search(phrases, again=i > 0), keep + _FOUND)
    return result.drop("bytes")


def without_spans(text: str | None, spans: list) -> str | None:
    """``text`` with the given spans cut out."""
    if text is None:
        return None
    edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(text)]
    return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """Whether benchmark phrases cover at least a twentieth of a document's words."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that benchmark phrases cover to a twentieth or more.

    All other documents keep every column as it was, passages below that share included.
    """
    found = benchmark_hits(docs, benchmark, window).where(contaminated())
    gone = broadcast_if_small(staged(found.select("text_hash").distinct(), "contaminated"))
    return packed(docs, text_hash=F.xxhash64(text_of("text"))).join(gone, "text_hash", "left_anti").select("row.*")
