"""Text input with exact line numbers, and both jobs started as programs."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path

from pairpath.operators import graph, paths

ROOT = Path(__file__).resolve().parents[1]


def launch(*args):
    conf = {"spark.ui.enabled": "false", "spark.master": "local[2]", "spark.sql.shuffle.partitions": "2",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="pairpath-job-")}
    submit = " ".join(f"--conf {k}={v}" for k, v in conf.items()) + " pyspark-shell"
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": submit, "PYTHONPATH": str(ROOT)}
    return subprocess.run([sys.executable, "-m", "pairpath.plans.jobs", *args], env=env, capture_output=True,
                          text=True, timeout=300)


def test_co_rating_program(spark, out_dir):
    source, output = f"{out_dir}/in", f"{out_dir}/out"
    os.mkdir(source)
    Path(source, "part.dat").write_text("U1::M2::7\nbroken\nU1::M1::5\nU2::M1::3\nU2::M2::4\n")
    assert launch("co-ratings", source, output).returncode != 0  # strict by default
    assert launch("co-ratings", source, f"{output}2", "--quarantine").returncode == 0
    text = "".join(p.read_text() for p in Path(f"{output}2", "job2").glob("part-*"))
    assert text.count("\n") == 1 and "M1" in text and "M2" in text
    bad = spark.read.parquet(f"{output}2/quarantine").collect()
    assert [(r.line_no, r.line) for r in bad] == [(2, "broken")]
    again = launch("co-ratings", source, f"{output}2", "--quarantine")
    assert again.returncode != 0 and "already exists" in again.stderr


def test_route_program(out_dir):
    source = f"{out_dir}/edges"
    os.mkdir(source)
    Path(source, "part.csv").write_text("A,B,3\nB,C,4\nA,C,9\nD,A,1\n")
    assert launch("shortest-paths", "A", source, f"{out_dir}/routes").returncode == 0
    lines = "".join(p.read_text() for p in Path(out_dir, "routes", "report").glob("part-*")).splitlines()
    assert [x.split(",")[:2] for x in lines] == [["B", "3"], ["C", "7"], ["D", "-1"]]


LINKS = "src string, dst string, weight bigint"


def test_start_of_a_search(spark):
    links = spark.createDataFrame([("A", "B", 5), ("C", "D", None)], LINKS)
    state = {r.node: (r.distance, r.hops, r.path) for r in paths.start_state(links, "A").collect()}
    assert state == {"A": (0, 0, ["A"]), **{n: (None, None, None) for n in "BCD"}}


def test_cheapest_edges_take_any_weight(spark):
    links = spark.createDataFrame([("A", "B", 0), ("A", "B", 5), ("C", "D", None)], LINKS)
    assert [tuple(r) for r in graph.cheapest_edges(links).collect()] == [("A", "B", 0, 2)]
