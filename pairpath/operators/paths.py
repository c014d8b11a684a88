"""Shortest routes by synchronous, frontier-only Bellman-Ford relaxation.

The state is a table (source, node, best route, round) of the routes found so far from
each start vertex, a route being the struct (distance, hops, path). Each round joins
only the *frontier* (vertices whose route improved in the previous round) to the
out-edges, keeps the least candidate struct per (source, node), and appends those that
beat the stored route. Rounds stop when no route improves.

Vertex sequences are long, so they don't take part in a search without a limit. It finds the
least distance and number of edges of every vertex; ``with_chosen_paths`` then follows the
edges that lie on such routes.

Chosen routes are deterministic: least total weight, then fewest edges, then the
smallest vertex sequence element by element, bytewise, which is exactly the order of
the struct.

Many start vertices run in one pass: ``source`` is part of every key, so the work of all
sources shares each join and shuffle. Edges and state are bucketed tables that are read in
place, so a round moves and writes only its candidates. A hub's out-edges are cut into
slices that lie in different buckets. Only a few numbers per round return to the Python
driver, as observed metrics of the round's one job.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pairpath.operators.graph import checked_links, edges as real_edges, vertices
from pairpath.session import append_bucketed, scratch_schema, stored

HUBS = [f"HUB{i}" for i in range(1, 9)]

# Ways through a vertex (edges in times edges out) up to which they become steps of their own.
WAYS_THROUGH = 64

# Every so many edges of a route the vertex sequence up to there is put together first.
STAGE = 8

# Out-edges of one vertex above which they are cut into slices of about this size.
SLICE_EDGES = 100_000


def routing_edges(links: DataFrame) -> DataFrame:
    """The edges relaxation needs: the cheapest weight per (src, dst), no self-loops.

    Parallel edges share one vertex sequence, so only the cheapest matters; a self-loop
    of positive weight never shortens a route.
    """
    return (
        real_edges(links)
        .where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.min("weight").alias("weight"))
    )


def short_steps(edges: DataFrame, with_via: bool = True) -> DataFrame:
    """``edges`` and all their pairs in a row: ``(src, dst, step)``, ``step`` being (weight, hops[, via]).

    ``via`` lists the vertices from the second on. Pairs that meet in a busy vertex, such as a
    hub, are left out, as their number grows with the square of its edges. A search over the
    least step between any two vertices needs half the rounds and finds the same routes.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.lit(1).alias("leaves")), F.struct(F.col("dst").alias("node"), F.lit(0).alias("leaves"))
    )).alias("end")).groupBy("end.node").agg(F.sum("end.leaves").alias("out"), F.count(F.lit(1)).alias("all"))
    calm = ends.where(F.col("out") * (F.col("all") - F.col("out")) <= WAYS_THROUGH).select("node")

    def step(weight, *onward: str):
        via = [F.array(*onward).alias("via")] if with_via else []
        return F.struct(weight.alias("weight"), F.lit(len(onward)).alias("hops"), *via).alias("step")

    first = edges.join(calm, F.col("dst") == F.col("node")).select("src", "node", F.col("weight").alias("one"))
    pairs = first.join(edges.select(F.col("src").alias("node"), "dst", "weight"), "node").where("src <> dst").select(
        "src", "dst", step(F.col("one") + F.col("weight"), "node", "dst"))
    return edges.select("src", "dst", step(F.col("weight"), "dst")).unionByName(pairs)


def _sources_frame(spark: SparkSession, sources) -> DataFrame:
    if isinstance(sources, DataFrame):
        return sources.select(F.col(sources.columns[0]).cast("string").alias("source"))
    if isinstance(sources, str):
        sources = [sources]
    return spark.createDataFrame([(s,) for s in sources], "source string")


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def init_distances(sources: DataFrame, with_paths: bool = True) -> DataFrame:
    """Start state: each source reaches itself at distance 0 with the route [source].

    Rows are (source, node, best, round); ``best`` is the route struct (distance, hops
    [, path]) and ``round`` 0 marks the rows the first round expands.
    """
    fields = [F.lit(0).cast("bigint").alias("distance"), F.lit(0).alias("hops")]
    if with_paths:
        fields.append(F.array(F.col("source")).alias("path"))
    return sources.select("source", F.col("source").alias("node"),
                          F.struct(*fields).alias("best"), F.lit(0).alias("round"))


def start_state(links: DataFrame, source: str) -> DataFrame:
    """Every vertex before a search begins: (source, node, distance, hops, path).

    Only ``source`` is reached, at distance 0; the others have NULL instead.
    """
    own = F.col("node") == F.lit(source)
    return vertices(links).select(
        F.lit(source).alias("source"), "node",
        F.when(own, F.lit(0).cast("bigint")).alias("distance"),
        F.when(own, F.lit(0)).alias("hops"),
        F.when(own, F.array("node")).alias("path"),
    )


def edge_slices(links: DataFrame, slice_edges: int = SLICE_EDGES) -> DataFrame:
    """(node, slices) of the vertices with more than ``slice_edges`` out-edges."""
    return (
        real_edges(links).groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > slice_edges)
        .select("node", F.ceil(F.col("n") / F.lit(slice_edges)).cast("int").alias("slices"))
    )


def relax_edges(frontier: DataFrame, graph: DataFrame, with_paths: bool = True) -> DataFrame:
    """Extend every frontier route by each out-edge: candidates (source, node, best).

    If ``graph`` is cut into slices, ``frontier`` has a row for each slice of its vertex. It may
    consist of the least ``short_steps``.
    """
    steps = "hops" in graph.columns
    fields = [
        (F.col("best.distance") + F.col("weight")).alias("distance"),
        (F.col("best.hops") + (graph["hops"] if steps else F.lit(1))).alias("hops"),
    ]
    if with_paths:
        onward = F.concat("best.path", "via") if steps else F.array_append(F.col("best.path"), F.col("dst"))
        fields.append(onward.alias("path"))
    keys = frontier["node"] == graph["src"]
    if "slice" in graph.columns:
        keys &= frontier["slice"] == graph["slice"]
    return frontier.join(graph, keys).select("source", F.col("dst").alias("node"), F.struct(*fields).alias("best"))


def best_candidates(candidates: DataFrame) -> DataFrame:
    """The least candidate route per (source, node): (source, node, _new).

    ``min`` over the route struct is a total order with no ties left to chance, and it is
    combined partially inside each task before the shuffle.
    """
    return candidates.groupBy("source", "node").agg(F.min("best").alias("_new"))


def least_routes(routes: DataFrame) -> DataFrame:
    """The current row per (source, node) of all routes stored so far: the latest round's."""
    if "path" not in routes.schema["best"].dataType.names:
        # Plain numbers are combined in place, without sorting the whole state.
        parts = [F.max_by(f"best.{c}", "round").alias(c) for c in ("distance", "hops")]
        return routes.groupBy("source", "node").agg(*parts, F.max("round").alias("round")).select(
            "source", "node", F.struct("distance", "hops").alias("best"), "round")
    latest = F.max(F.struct("round", "best")).alias("_last")
    return routes.groupBy("source", "node").agg(latest).select("source", "node", "_last.best", "_last.round")


def improvements(state: DataFrame, best: DataFrame, round_no: int) -> DataFrame:
    """The new routes that beat the one in ``state`` or reach a vertex first."""
    old = state.select("source", "node", F.col("best").alias("_old"))
    return best.join(old, ["source", "node"], "left").where(
        F.col("_old").isNull() | (F.col("_new") < F.col("_old"))
    ).select("source", "node", F.col("_new").alias("best"), F.lit(round_no).alias("round"))


def merge_distances(state: DataFrame, best: DataFrame, round_no: int) -> DataFrame:
    """Keep the better of the stored and the new route; improved rows get ``round_no``."""
    return least_routes(state.unionByName(improvements(state, best, round_no)))


def count_improved(round_no: int):
    """Observed metric: rows improved in ``round_no`` (read from the same job's result)."""
    return F.count_if(F.col("round") == round_no).alias("improved")


def with_chosen_paths(state: DataFrame, edges: DataFrame, schema: str) -> DataFrame:
    """Add the chosen route ``path`` to the finished ``state(source, node, distance, hops, ...)``.

    An edge lies on a least route if it explains its end's distance and hops by those of its
    start. Most vertices are entered by one such edge only. Their routes are put together from
    pieces, each of which begins at a stop: a vertex that several edges enter or that is a multiple
    of ``STAGE`` edges away. Stops get their whole route one after another, the smallest
    sequence of all that enter; the other vertices then need a single join. Steps are staged as
    tables in ``schema``.
    """
    numbers = count()

    def staged(rows: DataFrame) -> DataFrame:
        table = f"{schema}.step_{next(numbers)}"
        rows.write.saveAsTable(table)
        return state.sparkSession.table(table)

    ends = state.select("source", "node", "distance", "hops")
    start = ends.select("source", F.col("node").alias("src"), F.col("distance").alias("_d"), F.col("hops").alias("_h"))
    entering = start.join(edges.select("src", "dst", "weight"), "src").select(
        "source", F.col("dst").alias("node"), (F.col("_d") + F.col("weight")).alias("distance"),
        (F.col("_h") + 1).alias("hops"), F.col("src").alias("before"))
    entered = entering.join(ends, ["source", "node", "distance", "hops"]).groupBy("source", "node").agg(
        F.collect_list("before").alias("before"))
    keys, none = ["source", "node"], F.array().cast("array<string>")
    known = staged(state.join(entered, keys, "left"))
    stop = (F.col("hops") % STAGE == 0) | (F.size("before") > 1)
    pieces = staged(known.select(
        *keys, F.when(stop, F.col("node")).otherwise(F.col("before")[0]).alias("top"),
        F.when(stop, none).otherwise(F.array("node")).alias("piece")))
    for _ in range((STAGE - 1).bit_length()):
        upper = pieces.select("source", F.col("node").alias("top"), F.col("top").alias("_top"), F.col("piece").alias("_piece"))
        pieces = staged(pieces.join(upper, ["source", "top"]).select(
            *keys, F.col("_top").alias("top"), F.concat("_piece", "piece").alias("piece")))
    ways = staged(
        known.where(stop & (F.col("hops") > 0)).select(
            "source", F.col("node").alias("stop"), F.size("before").alias("ways"), F.explode("before").alias("node"))
        .join(pieces, keys).select("source", "top", "stop", "ways", F.array_append("piece", F.col("stop")).alias("piece")))
    fresh = known.where("hops = 0").select("source", F.col("node").alias("top"), F.array("node").alias("path"))
    whole, waiting = [], None
    while not fresh.isEmpty():
        whole.append(fresh)
        found = ways.join(fresh, ["source", "top"]).select(
            "source", "stop", "ways", F.lit(1).alias("seen"), F.concat("path", "piece").alias("path"))
        # A stop waits until all that enter it are known.
        found = found if waiting is None else found.unionByName(waiting)
        least = staged(found.groupBy("source", "stop", "ways").agg(
            F.sum("seen").cast("int").alias("seen"), F.min("path").alias("path")))
        waiting = least.where("seen < ways")
        fresh = least.where("seen = ways").select("source", F.col("stop").alias("top"), "path")
    routes = pieces.join(reduce(DataFrame.unionByName, whole), ["source", "top"]).select(
        *keys, F.concat("path", "piece").alias("path"))
    return state.join(routes, keys)


def finalize_paths(state: DataFrame, links: DataFrame, source: str) -> DataFrame:
    """One row per vertex other than ``source``: (node, distance, path), NULL if unreached."""
    reached = state.where(F.col("source") == F.lit(source)).select("node", "distance", "path")
    others = vertices(links).where(F.col("node") != F.lit(source))
    return others.join(reached, "node", "left")


def shortest_path_state(
    links: DataFrame,
    sources,
    max_rounds: int | None = None,
    fail_at_limit: bool = False,
    on_round=None,
    with_paths: bool = True,
    initial: DataFrame | None = None,
    restart_from: DataFrame | None = None,
    target: str | None = None,
    slice_edges: int = SLICE_EDGES,
) -> DataFrame:
    """Best routes from each source: (source, node, distance, hops, path, round).

    One row per source and vertex reached from it, the source itself included with
    distance 0. ``sources`` is a vertex name, a list of names or a one-column DataFrame
    of names.

    ``max_rounds`` bounds the number of edges a walk may use (one edge per round);
    ``fail_at_limit`` makes reaching it an error instead of a cut-off.
    ``on_round(round, improved)`` is called after every round.
    Without ``with_paths`` routes are ranked by (distance, hops) only and ``path`` is
    NULL, which keeps the state small when only distances are wanted.

    ``initial`` (source, node, distance, hops, path) continues from stored routes after
    edges were added: relaxation restarts from the stored vertices listed in
    ``restart_from`` (one ``node`` column), typically the start points of the new edges.

    With a single source and a ``target``, only the target's route is wanted: vertices
    whose distance already reaches the target's best distance are not expanded, and the
    search stops as soon as no frontier vertex is closer than that. Later rounds only
    add edges and weights are positive, so nothing pruned could improve the target.

    A route's rank is the struct (distance, hops, path): least weight, then fewest
    edges, then the smallest vertex sequence. Extending two routes by the same edge keeps
    their order, so relaxation converges to the least struct for every vertex.

    A vertex with more than ``slice_edges`` out-edges has them spread over several tasks.

    Unless rounds are limited or watched, each takes up to two edges at once.

    Rounds work on tables under the checkpoint folder, which are removed at the end; the
    result is stored there.
    """
    spark = links.sparkSession
    # A limit may leave a vertex with a route whose parts aren't the least ones themselves.
    paths_later = with_paths and max_rounds is None and target is None
    with_paths = with_paths and not paths_later
    buckets = _partitions(spark)
    state = init_distances(_sources_frame(spark, sources).distinct(), with_paths)
    if initial is not None:
        known = initial.select(
            "source", "node",
            F.struct("distance", "hops", *(["path"] if with_paths else [])).alias("best"),
        )
        marked = known.join(restart_from.select("node").distinct().withColumn("_go", F.lit(True)),
                             "node", "left")
        known = marked.select("source", "node", "best",
                              F.when(F.col("_go"), 0).otherwise(-1).alias("round"))
        state = known.unionByName(state.join(known.select("source", "node"), ["source", "node"], "left_anti"))
    with scratch_schema(spark, "routes") as schema:
        edges, routes = f"{schema}.edges", f"{schema}.routes"
        edge_slices(links, slice_edges).write.saveAsTable(f"{schema}.hubs")
        hubs = spark.table(f"{schema}.hubs")
        slices = F.coalesce(F.col("slices"), F.lit(1))
        graph = routing_edges(links)
        double = max_rounds is None and on_round is None
        if double:
            graph.write.saveAsTable(f"{schema}.single")
            graph = short_steps(spark.table(f"{schema}.single"), with_paths)
        placed = graph.join(hubs.withColumnRenamed("node", "src"), "src", "left").withColumn(
            "slice", F.pmod(F.xxhash64("dst"), slices).cast("int")).drop("slices").repartition(buckets, "src", "slice")
        if double:
            # The least steps are chosen where they will lie, so they are moved only once.
            placed = placed.groupBy("src", "slice", "dst").agg(F.min("step").alias("step")).select("src", "dst", "step.*", "slice")
        append_bucketed(placed, edges, ["src", "slice"], buckets)
        append_bucketed(state.repartition(buckets, "source", "node"), routes, ["source", "node"], buckets, ("round",))
        rounds = 0
        # With a target: its least distance so far, from which on nothing is expanded.
        bound = 0 if target is not None and target == sources else None
        while True:
            if max_rounds is not None and rounds >= max_rounds:
                if fail_at_limit:
                    raise RuntimeError(f"shortest paths did not converge in {max_rounds} rounds")
                break
            rounds += 1
            so_far = spark.table(routes)
            frontier = so_far.where(F.col("round") == rounds - 1)
            if bound is not None:
                frontier = frontier.where(F.col("best.distance") < F.lit(bound))
            frontier = frontier.join(hubs, "node", "left").select(
                "source", "node", "best", F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"))
            best = best_candidates(relax_edges(frontier, spark.table(edges), with_paths))
            watch = Observation(f"round-{rounds}")
            append_bucketed(
                improvements(least_routes(so_far), best, rounds).observe(
                    watch,
                    count_improved(rounds),
                    F.min("best.distance").alias("nearest"),
                    F.min(F.when(F.col("node") == F.lit(target), F.col("best.distance"))).alias("to_target"),
                ),
                routes, ["source", "node"], buckets, ("round",),
            )
            found = watch.get
            improved = found["improved"]
            if found["to_target"] is not None:
                bound = found["to_target"]
            if bound is not None and (found["nearest"] is None or found["nearest"] >= bound):
                improved = 0
            if on_round is not None:
                on_round(rounds, improved)
            if improved == 0:
                break
        path = [] if paths_later else [F.col("best.path") if with_paths else F.lit(None).cast("array<string>").alias("path")]
        state = least_routes(spark.table(routes)).select(
            "source", "node", F.col("best.distance").alias("distance"), F.col("best.hops").alias("hops"), *path, "round")
        if paths_later:
            state.write.saveAsTable(f"{schema}.found")
            single = spark.table(f"{schema}.single") if double else spark.table(edges)
            state = with_chosen_paths(spark.table(f"{schema}.found"), single, schema)
        return stored(state.select("source", "node", "distance", "hops", "path", "round"), "found-routes")


def shortest_paths(links: DataFrame, source: str = "HUB1",
                   max_rounds: int | None = None) -> DataFrame:
    """From ``source``: one row per other vertex with its least distance and chosen route
    (NULL for both when unreachable). A source absent from the graph reaches nothing."""
    state = shortest_path_state(links, source, max_rounds=max_rounds,
                                fail_at_limit=max_rounds is not None)
    return finalize_paths(state, links, source)


def hop_limited_distances(links: DataFrame, source: str = "HUB1", k: int = 4) -> DataFrame:
    """Least distance and chosen route from ``source`` over walks of at most ``k`` edges."""
    state = shortest_path_state(links, source, max_rounds=k)
    return finalize_paths(state, links, source)


def multi_source_shortest_paths(links: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """Least distance and chosen route from each source to every other vertex, in one run.

    ``sources`` is a list of vertex names (default the eight hubs); each vertex row is
    expanded once per source, so the result has one row per (source, other vertex).
    """
    names = list(HUBS if sources is None else dict.fromkeys(sources))
    state = shortest_path_state(links, names)
    grid = vertices(links).select(
        F.explode(F.array(*[F.lit(s) for s in names])).alias("source"), "node"
    ).where(F.col("node") != F.col("source"))
    return grid.join(state, ["source", "node"], "left").select("source", "node", "distance", "path")
