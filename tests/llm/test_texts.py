"""Benchmark overlap, languages, tokens, packing and personal data on small, odd tables."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pairpath.llm import decontaminate, language_id, packing, privacy, queries, token_counts
from pairpath.llm.fm_index import FMIndex, suffix_order

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_index_finds_every_occurrence():
    random = np.random.default_rng(1)
    for n, top in ((1, 2), (7, 2), (60, 3), (500, 30)):
        text = random.integers(1, top + 1, n)
        ended = np.append(text, 0)
        assert suffix_order(ended).tolist() == sorted(range(n + 1), key=lambda i: ended[i:].tolist())
        index = FMIndex(text)
        for length in (1, 3):
            phrases = np.unique(random.integers(1, top + 2, (20, length)), axis=0)
            found = sorted(zip(*(x.tolist() for x in index.find(phrases))))
            assert found == [
                (i, j) for i, p in enumerate(phrases.tolist()) for j in range(n - length + 1)
                if text[j:j + length].tolist() == p
            ]


@pytest.mark.parametrize("block", [1 << 25, 150])
def test_benchmark_hits(spark, documents, nothing, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    items = [(1, " ".join(f"W{i}," for i in range(5, 25))), (2, "Short   ONE"), (3, None), (None, "two spaces"), (10, "absent words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    phrases = defaultdict(set)
    for item, text in items:
        words = WORD.findall((text or "").lower())
        for i in range(max(1, len(words) - 12) if words else 0):
            phrases[tuple(words[i:i + 13])].add(item)
    rows = {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in decontaminate.benchmark_hits(documents, benchmark).collect()}
    want = set()
    for r in documents.collect():
        words, hit, found = WORD.findall((r.text or "").lower()), set(), set()
        for phrase, owners in phrases.items():
            for i in range(len(words) - len(phrase) + 1):
                if tuple(words[i:i + len(phrase)]) == phrase:
                    hit.update(range(i, i + len(phrase)))
                    found |= owners
        want.add((r.doc_id, len(words), len(hit), tuple(sorted(str(i) for i in found if i is not None))))
    assert rows == want
    assert decontaminate.benchmark_hits(nothing, benchmark).count() == 0
    assert {r.n_hit for r in decontaminate.benchmark_hits(documents, benchmark.limit(0)).collect()} == {0}


def test_spans_cut_out_what_was_found(spark):
    docs = spark.createDataFrame([(1, "Ä keep. Remove this, please! keep")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "remove THIS please")], "item_id long, text string")
    row = decontaminate.benchmark_hits(docs, benchmark).first()
    assert decontaminate.without_spans(docs.first().text, row.spans) == "Ä keep. ! keep"


def test_languages_of_held_out_documents(spark, data_dir, documents):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    model = language_id.fit(docs.where(~queries.held_out()))
    rated = docs.where(queries.held_out()).where("text rlike '[a-z]' AND lang IS NOT NULL")
    right = rated.select((F.col("lang") == language_id.identify(model)["lang"]).cast("double").alias("x"))
    assert right.agg(F.avg("x")).first()[0] > 0.97
    odd = documents.select("text", language_id.identify(model).alias("found")).collect()
    assert all((r.found.lang == "und") == (not r.text) and 0 <= r.found.score <= 1 for r in odd)
    assert language_id.fit(documents.where("false")) is None
    assert language_id.in_known_language(documents, None).count() == 0


def test_documents_in_an_unlearned_language_are_rejected(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).where("text rlike '[a-z]' AND lang IS NOT NULL")
    for left_out in ("de", "fr"):
        model = language_id.fit(docs.where(~queries.held_out() & (F.col("lang") != left_out)))
        new = docs.where(queries.held_out() | (F.col("lang") == left_out)).select(
            (F.col("lang") == left_out).alias("unlearned"), F.length("text").alias("size"),
            language_id.identify(model)["accepted"].alias("accepted"),
        ).collect()
        assert all(r.accepted for r in new if not r.unlearned)
        long = [r.accepted for r in new if r.unlearned and r["size"] > 300]
        assert len(long) > 50 and sum(long) < 0.05 * len(long)


def test_every_prefix_has_the_tokenizers_count(tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    counter, tokenizer = token_counts.PrefixCounter(path), Tokenizer.from_file(path)
    texts = [
        "It's we're <|endoftext|>x Don't", " x'll!! ...?'re 12ab ½  ", "a\x1cb  c \n\n d ", "漢字 👍🏽 É́",
        "----------======", "!<|endoftext|><|endof", "hahahaha haha\xa0 \t b",
    ]
    for text in texts:
        table = counter.table(text)
        for i in range(len(text) + 1):
            want = len(tokenizer.encode(text[:i], add_special_tokens=False).ids)
            assert token_counts.tokens_in(table, len(text[:i].encode())) == want, text[:i]
        cut = token_counts.bytes_within(table, 3)
        assert token_counts.tokens_in(table, cut) <= 3


def test_many_special_strings_are_counted(tokenizers):
    counter = token_counts.PrefixCounter(os.path.join(tokenizers, "byte_bpe_50k.json"))
    line = token_counts.tokens_in(counter.table("<|endoftext|>\n<|endoftext|>")) - 1
    assert token_counts.tokens_in(counter.table("<|endoftext|>\n" * 100_000)) == 100_000 * line


def test_token_counts_of_documents(documents, nothing, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = sorted(tuple(r) for r in token_counts.prefix_counts(documents.na.fill({"doc_id": -1}), path, tables=False).collect())
    assert got == sorted(
        (-1 if r.doc_id is None else r.doc_id, len((r.text or "").encode()),
         len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in documents.collect()
    )
    assert token_counts.prefix_counts(nothing, path).count() == 0


def test_packing_keeps_every_token_once(documents, nothing, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(documents, path, capacity=512).collect()
    windows, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        windows[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id, r.doc_tokens].append((r.start, r.ids))
    for window in windows.values():
        ends = np.cumsum([n for _, n in sorted(window)]).tolist()
        assert [o for o, _ in sorted(window)] == [0, *ends[:-1]] and ends[-1] <= 512
    for r in documents.distinct().collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        found = sorted(set(pieces[r.doc_id, len(ids)]))
        assert np.frombuffer(b"".join(i for _, i in found), "<u4").tolist() == ids
    assert packing.pack(nothing, path).count() == 0


def test_ids_of_capitals_with_combining_marks(tokenizers):
    """Random letters and marks, composed or not, get the tokenizer's ids."""
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    encoder, tokenizer, draw = packing.Encoder(path), Tokenizer.from_file(path), random.Random(4)
    parts = [*"JTHWEAjthwea .\n\t", *map(chr, range(0x300, 0x36F)), "É", "ß", "\u0391", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randrange(12)))
        assert encoder.encode(text.encode()).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_many_tiny_pieces_are_balanced_together():
    group = packing.joined([1] * 500_000 + [256] * 10, packing.TOGETHER)
    sizes = np.bincount(group, [1] * 500_000 + [256] * 10)
    assert len(sizes) < 8200 and sizes.max() < packing.TOGETHER + packing.PIECE and (np.diff(group) >= 0).all()


def test_differencing_gives_near_equal_windows():
    sizes = np.random.default_rng(5).integers(1, 257, 900).tolist()
    placed = packing.windows_for(sizes, 2048)
    loads = np.bincount(placed, sizes)
    assert loads.max() <= 2048 and loads.max() - loads.min() <= 32


def luhn(digits):
    return sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def by_form(text):
    """Personal data by the bare patterns, leftmost and without retries."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        out += [("ip", *m.span())] if all(int(p) <= 255 for p in m[0].split(".")) else []
    for kind, pattern, low, high in (("card", r"[0-9]([\x20-]?[0-9])+", 13, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            out += [(kind, *m.span())] if low <= len(digits) <= high and (kind == "phone" or luhn(digits)) else []
    return out


def test_personal_data_by_form():
    """Random made-up strings of the characters that the patterns turn on."""
    draw = random.Random(6)
    parts = ["a", "b.c", "@", ".", "x@y.z", "+1", "4111 1111 1111 1111", "10.0.0.1", "-", " ", "(", ")", "255", "7", "é", "999"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randrange(14)))
        assert privacy.find(text) == by_form(text), repr(text)


def test_words_near_many_addresses():
    """Made-up addresses, 20,000 in one text, with words of any length around them."""
    text = " ".join(f"name{'x' * (i % 400)} a{i}@example.org" for i in range(20_000))
    found = privacy.find(text)
    near = list(privacy._near(text, found))
    assert len(found) == len(near) == 20_000
    assert [text[a:b] for a, b in near[0]] == ["name", "namex", "namexx"]


def test_personal_data_and_what_discloses_it(spark):
    """Made-up people and numbers: one odd name occurs only next to one address."""
    others = ["red green blue", "one two three", "north south east", "iron gold tin"]
    rows = [(i, f"{o} Zanthe writes zz@example.org about it") for i, o in enumerate(others)]
    rows += [(i, "writes about it") for i in range(10, 30)]
    rows += [(40, "pay 4111 1111 1111 1111, call +1 (555) 010-9999, host 10.0.0.1 not 300.1.1.1"), (41, None), (42, "")]
    found = {r.doc_id: r.spans for r in privacy.private_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows)
    assert privacy.sanitised(texts[0], found[0]) == "red green blue  writes [email] about it"
    assert privacy.sanitised(texts[40], found[40]) == "pay [card], call [phone], host [ip] not 300.1.1.1"
    assert all(not found[i] for i in (10, 41, 42)) and len(found) == len(rows)


def test_copied_documents_keep_their_disclosing_words(spark):
    """A made-up name stands next to one made-up address in three passages of a document with ten copies."""
    others = ["red green blue", "one two three", "north south east"]
    text = " and so on".join(f"{o} Zanthe writes zz@example.org about it" + " and" * 9 for o in others)
    rows = [(i, text) for i in range(10)] + [(i, f"writes about it and so on {' '.join(others)}") for i in range(10, 40)]
    found = privacy.private_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    terms = {r.doc_id: [text[s.start:s.end] for s in r.spans if privacy.KINDS[s.kind] == "term"] for r in found}
    assert all(terms[i] == (["Zanthe"] * 3 if i < 10 else []) for i in range(40))


def test_names_beside_data_mentioned_once_or_twice(spark):
    """Made-up people: names and a nickname that occur only there, beside common and rare words."""
    texts = [
        "The report was sent by Quenby to qq@example.org before noon",
        "The bill was paid by mirrik from mm@example.org after lunch", "Ask mirrik or write to mm@example.org about it",
        "The report was kept by Ottoline in a perfunctory way, see oo@example.org for more",
    ]
    rest = ["The report was sent before noon", "The bill was paid after lunch", "Ask or write to us about it", "See more, kept by us"]
    rows = list(enumerate(texts + rest * 5))
    found = privacy.private_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    text = dict(rows)
    terms = {r.doc_id: [text[r.doc_id][s.start:s.end] for s in r.spans if privacy.KINDS[s.kind] == "term"] for r in found}
    assert [terms[i] for i in range(4)] == [["Quenby"], ["mirrik"], ["mirrik"], ["Ottoline"]]
    assert not any(terms[i] for i in range(4, len(rows)))
