"""The prefix trie against a trie of plain Python dictionaries."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from pairpath.llm import prefix_trie, queries


def expected(conversations):
    """The nodes of ``{id: [(role, text), ...]}``."""
    members = defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    children, out = defaultdict(list), set()
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def visit(path):
        below = [visit(p) for p in children[path]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves = sum(b[0] for b in below) or 1
        saved = (len(members[path]) - 1) * words + sum(b[1] for b in below)
        ends = ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        out.add((min(members[path]), len(path), parent, len(members[path]), len(children[path]), leaves, saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    if conversations:
        visit(())
    return out


def grouped(rows):
    turns = defaultdict(list)
    for c, turn, role, text in rows:
        turns[c].append((-1 if turn is None else turn, role or "", text or ""))
    return {c: [t[1:] for t in sorted(own)] for c, own in turns.items()}


@pytest.fixture(scope="module")
def rows():
    """Made-up chats with few distinct turns, so that prefixes are shared to all depths."""
    draw = random.Random(3)
    texts = ["hi", "hello  there", "", None, "one two three", "tab\tand\nline", "é"]
    out = []
    for c in [*range(100), -7, 2**40]:
        for turn in range(draw.randrange(1, 7)):
            out.append((c, turn or None, draw.choice(["user", "assistant", None]) if c % 3 else "user", draw.choice(texts[:2 + c % 6])))
    return out + [(200 + c, t, "user", "the same long talk") for c in range(40) for t in range(5)]


SCHEMA = "conv_id long, turn long, role string, text string"


def test_nodes_equal_a_plain_trie(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = prefix_trie.prefix_nodes(prefix_trie.turn_digests(table)).collect()
    assert {tuple(r) for r in got} == expected(grouped(rows))


def test_screening_by_a_full_sketch_changes_nothing(spark, rows, monkeypatch):
    class Full:
        value = prefix_trie.np.full(prefix_trie.BITS // 64, 2**64 - 1, "u8")

    monkeypatch.setattr(prefix_trie, "shared_bitmap", lambda cells: Full)
    got = prefix_trie.prefix_nodes(prefix_trie.turn_digests(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {tuple(r) for r in got} == expected(grouped(rows))


def test_shared_openings(spark, tmp_path, rows):
    rows = [r for r in rows if r[0] != 40]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/conversations.parquet")
    own = grouped(rows)
    rebuilt = {}
    for c, turns in own.items():
        opening = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = own.get(c - c % 20, [])[:opening] + turns[opening:]
    assert any(not turns for turns in rebuilt.values())
    got = queries.conversation_prefixes(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in got} == expected(rebuilt) and len(got) == len({tuple(r) for r in got})


def test_repeated_turns_extra_columns_and_no_rows(spark):
    rows = [(1, 0, "user", "x", "?"), (1, 0, "user", "x", "?"), (None, 0, "user", "x", None)]
    table = spark.createDataFrame(rows, SCHEMA + ", prefix string")
    got = prefix_trie.prefix_nodes(prefix_trie.turn_digests(table)).collect()
    assert sorted(r.depth for r in got) == [0, 1, 2]
    assert prefix_trie.prefix_nodes(prefix_trie.turn_digests(table.limit(0))).count() == 0
