"""Groups of similar texts against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pairpath.llm import minhash_forest as forest


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width, percent=80):
    sets = [shingles(t, width) for _, t in rows]
    left, out = set(range(len(rows))), Counter()
    while left:
        group, front = set(), [left.pop()]
        while front:
            x = front.pop()
            group.add(x)
            near = {y for y in left if sets[x] and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y])}
            left -= near
            front += near
        ids = [rows[i][0] for i in group if rows[i][0] is not None]
        out.update((rows[i][0], len(sets[i]), min(ids, default=None)) for i in group)
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: a hub with many changed copies, chains, copies, short and odd ones."""
    draw = random.Random(8)
    words = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    texts = []
    for size in (6, 30, 120, 400):
        base = words(size)
        texts += [" ".join(base)] * 3
        for _ in range(30):
            copy = list(base)
            for _ in range(max(1, draw.randrange(size // 15 + 1))):
                copy[draw.randrange(len(copy))] = draw.choice(["new", "other", *words(2)])
            texts.append("  ".join(copy).upper())
        for _ in range(12):
            base = base[max(1, size // 12):] + words(max(1, size // 12))
            texts.append("\n".join(base))
    notice = " ".join(words(40))
    texts += [f"{notice} {' '.join(words(20))}" for _ in range(40)] + [None, "", " \t", "one", "ONE", "one two", "w " * 9000]
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    return [*rows, (None, texts[0]), (None, "no other text"), (3, texts[3]), (3, "another text under the same id")]


@pytest.mark.parametrize("width", [4, 5])
def test_groups_equal_all_pairs(spark, rows, width):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    got = forest.similar_groups(docs.repartition(3), width).collect()
    assert Counter(map(tuple, got)) == expected(rows, width)


def test_crowded_regions_and_cut_clusters(spark, rows, monkeypatch):
    monkeypatch.setattr(forest, "CROWDED", 5)
    monkeypatch.setattr(forest, "SLICE_BYTES", 4000)
    got = forest.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert Counter(map(tuple, got)) == expected(rows, 4)


def test_pairs_within_a_crowd_are_linked(spark, monkeypatch):
    """Made-up signatures: all share many places, but only two and two agree well enough."""
    monkeypatch.setattr(forest, "CROWDED", 4)
    monkeypatch.setattr(forest, "DEPTHS", (4,))
    least, draw = forest._agreeing(80), random.Random(5)
    orders = [set(map(int, o)) for o in forest._levels()[0]]
    # The place that only a pair shares is in no order together with three of the common ones.
    common, extra = next(
        (set(places[1:]), places[0]) for places in (draw.sample(range(forest.PLACES), least) for _ in range(10_000))
        if not any(places[0] in o and o <= set(places) for o in orders))
    assert any(o <= common for o in orders)
    rows = []
    for node in range(60):
        marks = [7 if i in common else 1000 + node // 2 if i == extra else 2000 + node for i in range(forest.PLACES)]
        rows.append((node, bytearray(b"".join(m.to_bytes(2, "little") for m in marks))))
    links = forest._loose_links(spark.createDataFrame(rows, "node long, signature binary"), 80)
    assert {tuple(sorted(r)) for r in links.collect()} == {(n, n + 1) for n in range(0, 60, 2)}


def test_no_documents(spark):
    assert forest.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
