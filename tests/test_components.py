"""Components and page rank against direct computations on small graphs."""

from __future__ import annotations

import os

from pairpath.operators.components import strongly_connected_components, weakly_connected_components


def edges_of(spark, text):
    rows = []
    for item in text.split():
        f = item.split(",")
        rows.append((f[0], f[1], int(f[2]) if len(f) == 3 else None))
    return spark.createDataFrame(rows, "src string, dst string, weight bigint")


def brute_components(rows, directed):
    nodes = {s for s, _, _ in rows} | {d for _, d, _ in rows}
    adj = {n: set() for n in nodes}
    for s, d, w in rows:
        if w is None:
            continue
        adj[s].add(d)
        if not directed:
            adj[d].add(s)

    def reach(n):
        seen, stack = {n}, [n]
        while stack:
            for m in adj[stack.pop()]:
                if m not in seen:
                    seen.add(m)
                    stack.append(m)
        return seen

    r = {n: reach(n) for n in nodes}
    out = {}
    for n in nodes:
        comp = {m for m in r[n] if (n in r[m])} if directed else r[n]
        out[n] = (min(comp), len(comp))
    return out


TEXT = "A,B,1 B,C,1 C,A,1 C,D,1 D,E,1 E,D,1 F,G G,H,2 H,H,1 I,J,3"


def test_components_small(spark):
    e = edges_of(spark, TEXT)
    rows = [tuple(r) for r in e.collect()]
    weak = {r.node: (r.component, r.component_size) for r in weakly_connected_components(e).collect()}
    strong = {r.node: (r.component, r.component_size) for r in strongly_connected_components(e).collect()}
    assert weak == brute_components(rows, directed=False)
    assert strong == brute_components(rows, directed=True)


def test_components_on_table(spark, data_dir):
    links = spark.read.parquet(os.path.join(data_dir, "sf0.001", "links.parquet"))
    rows = [tuple(r) for r in links.collect()]
    weak = {r.node: (r.component, r.component_size) for r in weakly_connected_components(links).collect()}
    strong = {r.node: (r.component, r.component_size) for r in strongly_connected_components(links).collect()}
    assert weak == brute_components(rows, directed=False)
    assert strong == brute_components(rows, directed=True)
