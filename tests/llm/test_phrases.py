"""Collocations and their counts against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairpath.llm import phrases


def pieces(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall(r"[^\x20\x09]+", p) for p in re.split(r"[.,;:!?\x0A-\x0D]", text)]


def every_phrase(rows):
    out, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in pieces(text):
            words[lang] += len(piece)
            for size in range(1, 5):
                for i in range(len(piece) - size + 1):
                    out[lang, tuple(piece[i:i + size])] += 1
    return out, words


def expected(rows, least, most):
    times, words = every_phrase(rows)
    found = {k: a for k, a in times.items() if len(k[1]) > 1 and a >= least}
    out = {}
    for (lang, p), a in found.items():
        inside = any(
            other == lang and len(q) > len(p) and 100 * b >= 80 * a
            and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            for (other, q), b in found.items()
        )
        if not inside:
            cuts = [(times[lang, p[:k]], times[lang, p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), a, l, r, words[lang], score))
    return {
        (lang, rank, row[2].decode(), *row[3:])
        for lang, rows in out.items() for rank, row in enumerate(sorted(rows)[:most], 1)
    }


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in which some phrases recur, with copies, odd characters and nulls."""
    draw = random.Random(5)
    fixed = ["the quick brown fox", "New York", "a a a a a a", "été à côté", "of the", "in a nutshell then"]
    vocabulary = ["the", "of", "a", "fox", "york", "new", "\x00x", "ß", "naïve", "then"]
    text = lambda: "".join(
        draw.choice([*fixed, *vocabulary]) + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "! "])
        for _ in range(draw.randrange(60))
    )
    some = [(draw.choice(["en", "fr", None]), text()) for _ in range(150)]
    return [*some, *some[:40] * 3, ("en", None), ("en", ""), ("en", "..., !"), (None, "word " * 9000)]


@pytest.mark.parametrize("least, most", [(30, 2000), (5, 7)])
def test_collocations_equal_brute_force(spark, rows, least, most):
    docs = spark.createDataFrame([(l, t, "x") for l, t in rows], "lang string, text string, phrase string")
    got = phrases.collocations(docs.repartition(5), least, most).collect()
    assert {tuple(r) for r in got} == expected(rows, least, most) and len(got) == len({tuple(r) for r in got})


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@given(st.lists(st.sampled_from(["a", "b", "c", "D", ".", "é", "long"]), max_size=400), st.integers(0, 3))
@settings(max_examples=60, deadline=None)
def test_chunks_hold_each_phrase_start_once(tokens, repeats):
    text = " ".join(tokens * (repeats + 1)).encode()
    back = []
    for chunk, last in phrases.chunks(text):
        back += chunk.split() if last else chunk.split()[:-phrases.OVERLAP]
    assert back == text.lower().replace(b"\xc3\x89", b"\xc3\xa9").split()
