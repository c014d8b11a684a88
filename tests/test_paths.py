"""Shortest routes on the documented graphs, corner cases and a brute-force check."""

from __future__ import annotations

import heapq
import os
import re
from pathlib import Path

import pytest

from pairpath.operators import paths as P

SAMPLE = "N0,N1,4 N0,N2,3 N1,N2,2 N1,N3,2 N2,N3,7 N3,N4,2 N4,N0,4 N4,N1,4 N4,N5,6"
SAMPLE_FILE = SAMPLE + " N6,N5,5 N7,N8,2"


def edges_of(spark, text):
    rows = []
    for item in text.split():
        f = item.split(",")
        rows.append((f[0], f[1], int(f[2]) if len(f) == 3 else None))
    return spark.createDataFrame(rows, "src string, dst string, weight bigint")


def test_weight_below_one_fails(spark):
    with pytest.raises(Exception, match="below 1"):
        P.shortest_paths(edges_of(spark, "A,B,0"), "A").collect()


def dijkstra(rows, source):
    adj = {}
    for s, d, w in rows:
        if w is not None and s != d:
            adj.setdefault(s, {})
            adj[s][d] = min(w, adj[s].get(d, w))
    best, heap = {}, [(0, 0, (source,), source)]
    while heap:
        d, k, p, v = heapq.heappop(heap)
        if v in best:
            continue
        best[v] = (d, list(p))
        for u, w in adj.get(v, {}).items():
            if u not in best:
                heapq.heappush(heap, (d + w, k + 1, p + (u,), u))
    return best


def test_matches_dijkstra_on_table(spark, data_dir):
    links = spark.read.parquet(os.path.join(data_dir, "sf0.001", "links.parquet"))
    rows = [tuple(r) for r in links.collect()]
    expected = dijkstra(rows, "HUB1")
    got = {r.node: (r.distance, r.path) for r in P.shortest_paths(links, "HUB1").collect()}
    names = {s for s, _, _ in rows} | {d for _, d, _ in rows}
    assert set(got) == names - {"HUB1"}
    for node, value in got.items():
        assert value == expected.get(node, (None, None))


def test_multi_source_equals_single_runs(spark, data_dir):
    links = spark.read.parquet(os.path.join(data_dir, "sf0.001", "links.parquet"))
    rows = [tuple(r) for r in links.collect()]
    multi = P.multi_source_shortest_paths(links, ["HUB2", "HUB3"]).collect()
    for r in multi:
        exp = dijkstra(rows, r.source).get(r.node, (None, None))
        assert (r.distance, r.path) == exp


def test_long_routes_with_many_equals(spark, monkeypatch):
    """Routes are chosen among equals, but vertex sequences take no part in the search itself."""
    rows = [(f"{'zay'[y]}{x}", f"{'zay'[y + b]}{x + a}", 1) for x in range(20) for y in range(3)
            for a, b in ((1, 0), (0, 1)) if x + a < 20 and y + b < 3]
    relax, carried = P.relax_edges, []
    monkeypatch.setattr(P, "relax_edges", lambda f, g, with_paths=True: carried.append(with_paths) or relax(f, g, with_paths))
    got = P.shortest_path_state(spark.createDataFrame(rows, "src string, dst string, weight bigint"), "z0")
    assert {r.node: (r.distance, r.path) for r in got.collect()} == dijkstra(rows, "z0")
    assert carried and not any(carried)


def test_steps_of_a_search_for_distances_name_no_vertices_between(spark, monkeypatch):
    relax, fields = P.relax_edges, set()
    monkeypatch.setattr(P, "relax_edges", lambda f, g, with_paths=True: fields.update(g.columns) or relax(f, g, with_paths))
    got = P.shortest_path_state(edges_of(spark, "A,B,1 B,C,1 C,D,1 A,D,5 A,C,2"), "A")
    assert {r.node: (r.distance, r.path) for r in got.collect()} == {
        "A": (0, ["A"]), "B": (1, ["A", "B"]), "C": (2, ["A", "C"]), "D": (3, ["A", "C", "D"])}
    assert fields == {"src", "dst", "weight", "hops", "slice"}


def test_sliced_hub_and_removed_tables(spark):
    rows = [("H", f"V{i}", i + 1) for i in range(12)] + [(f"V{i}", "H", 1) for i in range(12)] + [("V0", "V9", 2)]
    links = spark.createDataFrame(rows, "src string, dst string, weight bigint")
    assert [tuple(r) for r in P.edge_slices(links, 5).collect()] == [("H", 3)]
    state = P.shortest_path_state(links, "V3", slice_edges=5)
    assert {r.node: (r.distance, r.path) for r in state.collect()} == dijkstra(rows, "V3")
    assert [d.name for d in spark.catalog.listDatabases("pairpath_*")] == []
    root = Path(re.sub("^file:", "", spark.sparkContext.getCheckpointDir()))
    assert list(root.glob("pairpath-routes-*")) == []


def test_route_steps(spark):
    links = edges_of(spark, "A,B,1 A,C,5 B,C,1 X,Y")
    start = {r.node: (r.source, r.distance, r.hops, r.path) for r in P.start_state(links, "A").collect()}
    assert start == {"A": ("A", 0, 0, ["A"])} | {n: ("A", None, None, None) for n in "BCXY"}
    state = spark.sql("""
        SELECT 'A' AS source, node, named_struct('distance', d, 'hops', h, 'path', path) AS best, round FROM VALUES
            ('A', 0L, 0, array('A'), 0), ('B', 1L, 1, array('A', 'B'), 1), ('C', 5L, 1, array('A', 'C'), 1)
        AS routes(node, d, h, path, round)""")
    best = P.best_candidates(P.relax_edges(state.where("round = 1"), P.routing_edges(links)))
    assert [(r.node, tuple(r._new)) for r in best.collect()] == [("C", (2, 2, ["A", "B", "C"]))]
    merged = {r.node: (r.best.distance, r.round) for r in P.merge_distances(state, best, 2).collect()}
    assert merged == {"A": (0, 0), "B": (1, 1), "C": (2, 2)}
