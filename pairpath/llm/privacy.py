"""Personal data in texts, and the words around it that give it away.

Mail addresses, IP addresses, payment cards and phone numbers are found by their form. Each
distinct one is a protected entity. Removing it isn't enough when a word near it, such as a
rare name, occurs in the corpus almost only near that entity. How much a word tells is
estimated from the corpus: their pointwise mutual information, compared with the
information that the entity itself carries. Its shortfall is ``-log p(entity | word)``, so
a word discloses an entity if, of all documents with the word, at least a given share has
it near the entity. Such words are marked next to the entity's mentions.

With few different contexts that share says little: any rare word near an entity that is
mentioned once has it at one. The estimate is therefore smoothed: contexts short of a given
number count as if seen with a prior share, which is higher for words written like a name,
with a capital. So a name that occurs only beside a single mention is marked, and an ordinary
rare word isn't. Copies of a context count once, but copied documents do count in the share, on
both sides of it.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pairpath.llm.tables import broadcast_if_small, slices, staged, utf8

KINDS = ("email", "ip", "card", "phone", "term")

# Words on each side of a mention, different contexts from which a word's share of documents is
# taken as it is, and the share from which the word counts as disclosing.
REACH = 8
CONTEXTS = 3
DISCLOSED = 0.5

# The prior share of a word with a capital; other words have none.
NAMED = 0.25

# Candidate words that one pass over the corpus counts.
PASS_WORDS = 1_000_000

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern, sought from each ``@`` so that long runs cost little."""
    end = 0
    while (at := text.find("@", end)) >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        match = _EMAIL.match(text, start) if start < at else None
        if match:
            yield match.span()
        end = match.end() if match else at + 1


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find(text: str) -> list[tuple[str, int, int]]:
    """Personal data as ``(kind, start, end)`` in characters, by kind and place."""
    spans = [("email", a, b) for a, b in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = re.sub("[^0-9]", "", match[0])
            if 13 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *match.span()))
    if "+" in text:
        spans += [
            ("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15
        ]
    return spans


def _near(text: str, found: list[tuple[str, int, int]]) -> Iterator[list[tuple[int, int]]]:
    """For each span in ``found``, the places of the ``REACH`` words on each side of it.

    Words that are part of any span are left out.
    """
    words = [m.span() for m in _WORD.finditer(text)] if found else []
    starts, ends = [a for a, _ in words], [b for _, b in words]
    spans = sorted((a, b) for _, a, b in found)
    opened, reached = [a for a, _ in spans], list(accumulate((b for _, b in spans), max))
    free = lambda x, y: not (at := bisect_left(opened, y)) or reached[at - 1] <= x
    for _, a, b in found:
        before, after = bisect_right(ends, a), bisect_left(starts, b)
        yield [w for w in words[max(0, before - REACH):before] + words[after:after + REACH] if free(*w)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    near = pa.struct([
        ("entity", pa.int64()), ("context", pa.int64()), ("word", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
        ("first", pa.bool_()), ("named", pa.bool_()),
    ])
    signed = lambda text: xxh64_intdigest(text) - (1 << 63)
    for batch in slices(batches, "bytes"):
        spans, words = [], []
        for data in batch.column("bytes").to_pylist():
            text = data.decode("utf-8")
            found = find(text)
            spans.append([{"kind": KINDS.index(k), "start": a, "end": b} for k, a, b in found])
            around, met = [], set()
            for (_, a, b), places in zip(found, _near(text, found)):
                context = signed(" ".join(text[x:y].lower() for x, y in places))
                entity = signed(text[a:b])
                for x, y in places:
                    word = text[x:y].lower()
                    around.append({
                        "entity": entity, "context": context, "word": word, "start": x, "end": y,
                        "first": (entity, word) not in met, "named": text[x].isupper(),
                    })
                    met.add((entity, word))
            words.append(around)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(spans, pa.list_(span)), pa.array(words, pa.list_(near))],
            names=["doc_id", "spans", "near"],
        )


def _documents_with(words: frozenset[str]):
    """Count, for each of ``words``, the documents that have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in slices(batches, "bytes"):
            for data in batch.column("bytes").to_pylist():
                counts.update(words.intersection(_WORD.findall(data.decode("utf-8").lower())))
        yield pa.RecordBatch.from_pydict({
            "word": pa.array(counts.keys(), pa.string()), "documents": pa.array(counts.values(), pa.int64())
        })

    return run


def _discloses(share: Column) -> Column:
    """Whether a pair's smoothed ``share`` of documents is high enough, given its ``contexts``."""
    seen = F.least("contexts", F.lit(CONTEXTS))
    prior = F.when(F.col("named"), NAMED).otherwise(0.0)
    return seen * share + (CONTEXTS - seen) * prior >= CONTEXTS * DISCLOSED


def _disclosing(docs: DataFrame, near: DataFrame) -> DataFrame:
    """``(entity, word)`` pairs in which the word gives the entity away.

    ``first`` is true in one row of ``near`` for each document and pair.
    """
    met = near.groupBy("entity", "word").agg(
        F.count_distinct("context").alias("contexts"), F.count_if("first").alias("together"),
        F.bool_or("named").alias("named"),
    )
    # Pairs that wouldn't pass even if the word occurred nowhere else needn't be counted.
    pairs = staged(met.where(_discloses(F.lit(1.0))), "word-entity-pairs")
    words = staged(pairs.select("word").distinct(), "candidate-words")
    passes = -(-words.count() // PASS_WORDS)
    counts = None
    for i in range(passes):
        block = words.where(F.pmod(F.xxhash64("word"), F.lit(passes)) == i)
        held = frozenset(r["word"] for r in block.collect())
        found = docs.select(utf8("text").alias("bytes")).mapInArrow(_documents_with(held), "word string, documents long")
        counts = found if counts is None else counts.unionByName(found)
    if counts is None:
        return pairs.select("entity", "word")
    totals = counts.groupBy("word").agg(F.sum("documents").alias("documents"))
    return pairs.join(totals, "word").where(_discloses(F.col("together") / F.col("documents"))).select("entity", "word")


def private_spans(docs: DataFrame) -> DataFrame:
    """What to remove from each text of ``docs(doc_id, text)``.

    Returns ``doc_id`` and ``spans``, an array of ``(kind, start, end)`` in characters with
    ``kind`` an index into ``KINDS``, sorted; the last kind are disclosing words. Null and
    empty texts have none, and repeated rows are answered each.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("bytes"))
    scanned = staged(
        rows.mapInArrow(
            _scan,
            "doc_id long, spans array<struct<kind:int,start:int,end:int>>, "
            "near array<struct<entity:long,context:long,word:string,start:int,end:int,first:boolean,named:boolean>>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "private-data",
    )
    near = scanned.select("row", F.inline("near"))
    told = broadcast_if_small(staged(_disclosing(docs, near), "disclosing-words"))
    term = F.struct(F.lit(KINDS.index("term")).alias("kind"), "start", "end")
    terms = near.join(told, ["entity", "word"]).groupBy("row").agg(F.collect_set(term).alias("terms"))
    return scanned.join(broadcast_if_small(staged(terms, "disclosing-spans")), "row", "left").select(
        "doc_id", F.array_sort(F.concat("spans", F.coalesce("terms", F.array().cast("array<struct<kind:int,start:int,end:int>>")))).alias("spans")
    )


def sanitised(text: str, spans: list) -> str:
    """``text`` with each span generalised to its kind, and disclosing words removed."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if end > at:
            out += [text[at:max(at, start)], "" if KINDS[kind] == "term" else f"[{KINDS[kind]}]"]
            at = end
    return "".join([*out, text[at:]])
