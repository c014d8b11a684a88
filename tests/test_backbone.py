"""The cheapest backbone against Kruskal's algorithm, and closures against fresh searches."""

from __future__ import annotations

import heapq
import os
import random

import pytest

from pairpath.operators.backbone import cheapest_backbone
from pairpath.operators.closures import closure_impact
from pairpath.operators.paths import HUBS

LINK = "src string, dst string, weight bigint"


def kruskal(rows):
    least = {}
    for a, b, w in rows:
        if w is not None and a != b:
            pair = min(a, b), max(a, b)
            least[pair] = min(w, least.get(pair, w))
    root = {v: v for pair in least for v in pair}

    def find(v):
        while root[v] != v:
            root[v] = v = root[root[v]]
        return v

    out = set()
    for w, a, b in sorted((w, *pair) for pair, w in least.items()):
        if find(a) != find(b):
            root[find(a)] = find(b)
            out.add((a, b, w))
    return out


def random_links(seed, nodes, edges, top):
    draw = random.Random(seed)
    name = lambda: f"v{draw.randrange(nodes)}"
    rows = [(name(), name(), draw.randrange(1, top)) for _ in range(edges)]
    return rows + rows[:5] + [("alone", "also alone", None), ("v0", "v0", 1)]


@pytest.mark.parametrize("seed, nodes, edges, top", [(2, 60, 300, 4), (3, 200, 190, 1000)])
def test_backbone_equals_kruskal(spark, seed, nodes, edges, top):
    rows = random_links(seed, nodes, edges, top)
    got = [tuple(r) for r in cheapest_backbone(spark.createDataFrame(rows, LINK)).collect()]
    assert set(got) == kruskal(rows) and len(got) == len(set(got))


def test_backbone_of_a_long_chain_and_of_nothing(spark):
    """Falling weights make every vertex point the same way, the longest run of choices."""
    rows = [(f"{i:03}", f"{i + 1:03}", 500 - i) for i in range(300)]
    # The direction of links makes no difference.
    turned = [(b, a, w) if w % 2 else (a, b, w) for a, b, w in rows]
    assert {tuple(r) for r in cheapest_backbone(spark.createDataFrame(turned, LINK)).collect()} == set(rows)
    assert cheapest_backbone(spark.createDataFrame([("a", "b", None), ("c", "c", 4)], LINK)).count() == 0


def test_backbone_of_the_network(spark, data_dir):
    links = spark.read.parquet(os.path.join(data_dir, "odd", "links.parquet"))
    assert {tuple(r) for r in cheapest_backbone(links).collect()} == kruskal([tuple(r) for r in links.collect()])


def distances(rows, source, gone=None):
    """Dijkstra's algorithm without the vertex ``gone``."""
    out_edges = {}
    for a, b, w in rows:
        if w is not None and gone not in (a, b):
            out_edges.setdefault(a, []).append((b, w))
    found, queue = {}, [(0, source)]
    while queue:
        d, v = heapq.heappop(queue)
        if v not in found:
            found[v] = d
            for b, w in out_edges.get(v, []):
                heapq.heappush(queue, (d + w, b))
    return found


def fresh_searches(links, source, closed):
    rows = [tuple(r) for r in links.collect()]
    before, out = distances(rows, source), set()
    for name in closed:
        after = distances(rows, source, name)
        out |= {(name, v, d, after.get(v)) for v, d in before.items() if v not in (source, name) and after.get(v) != d}
    return out


def test_closures_equal_fresh_searches(spark):
    rows = random_links(7, 30, 70, 9)
    links = spark.createDataFrame(rows, LINK)
    closed = ["v1", "v2", "v3", "v0", "not there"]
    got = {tuple(r) for r in closure_impact(links, "v0", closed).collect()}
    assert got == fresh_searches(links, "v0", closed[:3]) and got


def test_hub_closures(spark, data_dir):
    links = spark.read.parquet(os.path.join(data_dir, "sf0.001", "links.parquet"))
    got = [tuple(r) for r in closure_impact(links).collect()]
    assert set(got) == fresh_searches(links, "HUB1", HUBS[1:])
    assert len(got) == len(set(got))
