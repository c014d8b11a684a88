"""URL rules, shards and archives on small, odd tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from pairpath.llm import sharding, url_filter, warc

PAGES = [
    (1, "https://www.example.com/en/a?q=1", "<p>same</p>"), (2, "http://a.EXAMPLE.com/en/b", "<p>same</p>"),
    (3, "http://example.com", None), (4, None, ""), (5, "no scheme", "é" * 5000), (6, "ftp://x.net/es/#f", "x\r\n\r\nWARC/1.1\r\n"),
    (6, "ftp://x.net/es/#f", "x\r\n\r\nWARC/1.1\r\n"), (None, "http://net/fr/", "<p>same</p>"), (8, "a://b.com/://c.net/es/", "8"),
]
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2)


def judged(url):
    match = re.match(r"(?s)(?:.*?)://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fit = [(len(h + p), h + p, v) for h, p, v in RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return host, path, *(max(fit)[1:] if fit else (None, "allow"))


@pytest.mark.parametrize("keys", [10_000_000, 2])
def test_url_rules(spark, pages, monkeypatch, keys):
    monkeypatch.setattr(url_filter, "PASS_KEYS", keys)
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = Counter(tuple(r) for r in url_filter.judge(pages, rules).collect())
    assert got == Counter((i, *judged(url)) for i, url, _ in PAGES)
    assert url_filter.judge(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_filter.judge(pages, rules.limit(0)).collect()} == {"allow"}


def test_cascade_is_exact(spark):
    """Thousands of keys make false positives on several levels."""
    universe = spark.range(20_000).selectExpr("CAST(id AS STRING) AS key")
    member = url_filter.cascade(universe.where("key % 7 = 0"), universe)
    assert universe.where(member(universe["key"]) != (universe["key"] % 7 == 0)).count() == 0


def test_shards(documents, nothing):
    rows = sharding.place(documents, sharding.tree_of(16), sharding.tree_of(17)).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == documents.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.place(nothing, sharding.tree_of(16), sharding.tree_of(17)).count() == 0


def test_weights_move_rows_only_between_changed_subtrees(spark):
    tree, heavier = sharding.tree_of(16), sharding.tree_of(16)
    for parent, child in (("root", "region 1"), ("region 1", "rack 2"), ("rack 2", "9")):
        heavier[parent][child] += 1.0
    moved = spark.range(20_000).select(
        sharding.shard_of("id", tree).alias("a"), sharding.shard_of("id", heavier).alias("b"),
        sharding.shard_of("id", sharding.tree_of(17)).alias("c"),
    ).collect()
    assert all(r.b // 8 == 1 for r in moved if r.a != r.b) and any(r.a != r.b for r in moved)
    assert {r.c for r in moved if r.a != r.c} == {16}
    assert all(1000 < n < 1500 for n in Counter(r.a for r in moved).values())


def test_archives_round_trip(pages, out_dir):
    index = warc.write_archives(pages, out_dir)
    got = warc.read_records(index, out_dir).collect()
    payloads = {p: (h or "").encode() for p, _, h in PAGES}
    assert Counter(r.page_id for r in got) == Counter(p for p, _, _ in PAGES)
    for r in got:
        assert r.payload_bytes == len(payloads[r.page_id])
        assert r.payload == (payloads[r.page_id] if r.record_type == "response" else None)
    assert {(r.page_id, r.refers_to) for r in got if r.record_type == "revisit"} == {(1, 2), (None, 2), (3, 4)}
    one = warc.read_records(index.where("page_id = 5"), out_dir).collect()
    assert [r.payload.decode() for r in one] == ["é" * 5000]
    assert warc.write_archives(pages.limit(0), f"{out_dir}/none").count() == 0
