"""Exact and near duplicates against brute force on small, odd tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pairpath.llm import exact_dedup, near_dedup, rice
from pairpath.llm.components import components


@given(st.sets(st.integers(0, 2**40 - 1)))
@settings(max_examples=50, deadline=None)
def test_codes_round_trip(values):
    ordered = np.array(sorted(values), np.uint64)
    assert rice.decode(rice.encode(ordered, 1 << 40)).tolist() == ordered.tolist()


def test_copy_groups(documents):
    rows = [(r.doc_id, r.text or "") for r in documents.collect()]
    members = {}
    for i, text in rows:
        members.setdefault(text, []).append(i)
    largest = {t: max(ids, key=lambda i: -1 if i is None else i) for t, ids in members.items()}
    want = Counter((i, largest[t], len(members[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in rows)
    got = exact_dedup.copy_groups(documents).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    kept = Counter(r.text_sha256 for r in got if r.kept)
    assert set(kept.values()) == {1} and len(kept) == len(members)


def test_one_row_of_each_text_stays(documents, nothing):
    rest = exact_dedup.without_copies(documents)
    assert rest.columns == documents.columns
    texts = Counter(r.text or "" for r in rest.collect())
    assert set(texts) == {r.text or "" for r in documents.collect()} and set(texts.values()) == {1}
    assert exact_dedup.without_copies(nothing).count() == 0
    assert exact_dedup.copy_groups(nothing).count() == 0


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance):
    left, out = set(prints), []
    while left:
        group, front = set(), [left.pop()]
        while front:
            x = front.pop()
            group.add(x)
            near = {y for y in left if (x ^ y).bit_count() <= distance}
            left -= near
            front += near
        out.append(group)
    return out


def test_near_groups(documents, nothing):
    rows = [(r.doc_id, fingerprint(r.text)) for r in documents.collect()]
    component = {}
    for group in groups({p for _, p in rows}, 3):
        ids = [i for i, p in rows if p in group and i is not None]
        component |= {p: min(ids, default=None) for p in group}
    got = near_dedup.near_groups(documents).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in got) == Counter(
        (i, f"{p:016x}", component[p]) for i, p in rows
    )
    assert near_dedup.near_groups(nothing).count() == 0
    assert near_dedup.without_near_copies(documents).columns == documents.columns


@pytest.mark.parametrize("rows", [300, 2**33])
def test_every_near_pair_is_connected(spark, rows):
    """A dense cluster, a chain and random fingerprints, for the blocks of small and huge tables."""
    random = np.random.default_rng(rows % 97)
    flips = lambda x, n: int(x) ^ sum(1 << int(b) for b in random.choice(64, n, replace=False))
    centre, chain = int(random.integers(2**63)), [int(random.integers(2**63))]
    for _ in range(60):
        chain.append(flips(chain[-1], 3))
    prints = {flips(centre, random.integers(1, 4)) for _ in range(150)} | set(chain) | {
        int(x) for x in random.integers(0, 2**64, 100, np.uint64)
    }
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    table = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    found = components(near_dedup.near_links(table, 3, rows)).collect()
    by_component = {}
    for r in found:
        by_component.setdefault(r.component, set()).add(r.node % 2**64)
    assert {frozenset(g) for g in by_component.values()} == {frozenset(g) for g in groups(prints, 3) if len(g) > 1}


def test_large_buckets_are_compared_in_slices(spark, monkeypatch):
    """Fingerprints that share their upper half, loosely linked, with slices of 50."""
    monkeypatch.setattr(near_dedup, "SLICE", 50)
    monkeypatch.setattr(near_dedup, "SAMPLED", 1)
    low = np.unique(np.random.default_rng(3).integers(0, 1 << 14, 600)) * 0x10001 % (1 << 31)
    prints = spark.createDataFrame([(int(x),) for x in low], "print long")
    sizes = [b.groupBy("choice", "part").count().agg(F.max("count")).first()[0] for b in near_dedup._buckets(prints, 3, len(low))]
    assert len(sizes) == 2 and max(sizes) < 3 * 50

    def joined(links):
        group = {int(x): {int(x)} for x in low}
        for a, b in links:
            if group[a] is not group[b]:
                group[a] |= group[b]
                group.update(dict.fromkeys(group[b], group[a]))
        return {frozenset(g) for g in group.values()}

    near = [(int(a), int(b)) for a in low for b in low[np.bitwise_count(low ^ a) <= 3]]
    found = [(r.a, r.b) for r in near_dedup.near_links(prints, 3, len(low)).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in found) and joined(found) == joined(near)
