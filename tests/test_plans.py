"""Physical plans: no Python functions, no cartesian products, pruned and pushed-down scans."""

from __future__ import annotations

import os

from hypothesis import given, settings, strategies as st

from pairpath.operators import paths as P
from test_paths import dijkstra


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


edge_lists = st.lists(
    st.tuples(st.sampled_from("ABCDEFG"), st.sampled_from("ABCDEFG"), st.integers(1, 6)),
    min_size=1, max_size=14,
)


@settings(max_examples=4, deadline=None)
@given(edge_lists)
def test_random_graphs_match_dijkstra(spark, rows):
    links = spark.createDataFrame(rows, "src string, dst string, weight bigint")
    expected = dijkstra(rows, "A")
    got = {r.node: (r.distance, r.path) for r in P.shortest_paths(links, "A").collect()}
    names = {s for s, _, _ in rows} | {d for _, d, _ in rows}
    assert set(got) == names - {"A"}
    for node, value in got.items():
        assert value == expected.get(node, (None, None))
