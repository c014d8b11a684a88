"""Every analysis as a function of (spark, folder): it reads the tables it needs from
``folder`` (``<folder>/<table>.parquet``) and returns the result DataFrame.

These are the entry points a scheduler or notebook calls; each one only wires table
readers to the operators of ``pairpath.operators`` and ``pairpath.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairpath.operators import (
    approx,
    backbone,
    backtest,
    closures,
    companions,
    components,
    graph,
    model,
    pagerank,
    paths,
    ratings,
    routes,
    similarity,
    stats,
    timeline,
)
from pairpath.plans import incremental, jobs, reports
from pairpath.session import configure, scratch_path
from pairpath.sources import lines, tables


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return tables.movie_ratings(spark, folder)


def _links(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return tables.links(spark, folder)


# Co-ratings ---------------------------------------------------------------------------

def user_histories(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.user_histories(_ratings(spark, folder))


def co_rating_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.co_rating_pairs(_ratings(spark, folder))


def co_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.co_ratings(_ratings(spark, folder))


def co_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.co_rating_counts(_ratings(spark, folder))


def co_rating_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return reports.co_rating_report_lines(_ratings(spark, folder))


def co_ratings_with_titles(spark: SparkSession, folder: str) -> DataFrame:
    counts = ratings.co_rating_counts(_ratings(spark, folder))
    return stats.with_titles(counts, tables.movies(spark, folder))


def distinct_user_co_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.distinct_user_co_ratings(_ratings(spark, folder))


# Rating profiles and quality ----------------------------------------------------------

def latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return stats.latest_ratings(_ratings(spark, folder))


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.movie_rating_stats(_ratings(spark, folder))


def user_activity_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.user_activity_stats(_ratings(spark, folder))


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return stats.rating_histogram(_ratings(spark, folder))


def duplicate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return stats.duplicate_ratings(_ratings(spark, folder))


def daily_movie_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return stats.daily_movie_ratings(_ratings(spark, folder))


def late_rating_report(spark: SparkSession, folder: str) -> DataFrame:
    return stats.late_rating_report(_ratings(spark, folder))


def rating_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return stats.rating_quality_report(_ratings(spark, folder), tables.movies(spark, folder))


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return stats.orphan_ratings(_ratings(spark, folder), tables.movies(spark, folder))


def movie_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    return stats.movie_id_variants(_ratings(spark, folder))


def genre_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.genre_rating_stats(_ratings(spark, folder), tables.movies(spark, folder))


def movie_popularity_rank(spark: SparkSession, folder: str) -> DataFrame:
    return stats.movie_popularity_rank(_ratings(spark, folder), tables.movies(spark, folder))


def user_rating_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return stats.user_rating_sessions(_ratings(spark, folder))


# Similarity -----------------------------------------------------------------------------

def item_cosine_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.item_cosine_similarity(_ratings(spark, folder))


def item_pearson_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.item_pearson_similarity(_ratings(spark, folder))


def item_jaccard_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.item_jaccard_similarity(_ratings(spark, folder))


def frequent_movie_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.frequent_movie_pairs(_ratings(spark, folder))


def movie_pair_rules(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.movie_pair_rules(_ratings(spark, folder))


def user_pair_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.user_pair_overlap(_ratings(spark, folder))


def top_similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.top_similar_movies(_ratings(spark, folder))


def item_knn_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.item_knn_recommendations(_ratings(spark, folder))


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_raters(_ratings(spark, folder))


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_rating_quantiles(_ratings(spark, folder))


def approx_top_co_rated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_co_rated_pairs(_ratings(spark, folder))


def minhash_similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    return approx.minhash_similar_movies(_ratings(spark, folder))


def stratified_rating_sample(spark: SparkSession, folder: str) -> DataFrame:
    return approx.stratified_rating_sample(_ratings(spark, folder))


def rating_model(spark: SparkSession, folder: str) -> DataFrame:
    return model.rating_model(_ratings(spark, folder))


# Parsing landed lines -----------------------------------------------------------------

def parse_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return lines.parse_rating_lines(tables.rating_lines(spark, folder))


def parse_edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return lines.parse_edge_lines(tables.edge_lines(spark, folder))


# Route network --------------------------------------------------------------------------

def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return graph.graph_vertices(_links(spark, folder))


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    return graph.adjacency_lists(_links(spark, folder))


def cheapest_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.cheapest_edges(_links(spark, folder))


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return graph.vertex_degrees(_links(spark, folder))


def edge_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return graph.edge_quality_report(_links(spark, folder))


def shortest_paths(spark: SparkSession, folder: str) -> DataFrame:
    return paths.shortest_paths(_links(spark, folder))


def hop_limited_distances(spark: SparkSession, folder: str) -> DataFrame:
    return paths.hop_limited_distances(_links(spark, folder))


def multi_source_shortest_paths(spark: SparkSession, folder: str) -> DataFrame:
    return paths.multi_source_shortest_paths(_links(spark, folder))


def sorted_route_lines(spark: SparkSession, folder: str) -> DataFrame:
    return routes.sorted_route_lines(_links(spark, folder))


def hop_distances(spark: SparkSession, folder: str) -> DataFrame:
    return routes.hop_distances(_links(spark, folder))


def shortest_path_tree(spark: SparkSession, folder: str) -> DataFrame:
    return routes.shortest_path_tree(_links(spark, folder))


def shortest_path_counts(spark: SparkSession, folder: str) -> DataFrame:
    return routes.shortest_path_counts(_links(spark, folder))


def distance_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return routes.distance_distribution(_links(spark, folder))


def point_to_point_route(spark: SparkSession, folder: str) -> DataFrame:
    return routes.point_to_point_route(_links(spark, folder))


def hub_distance_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return routes.hub_distance_matrix(_links(spark, folder))


def route_request_batch(spark: SparkSession, folder: str) -> DataFrame:
    return routes.route_request_batch(tables.route_requests(spark, folder), _links(spark, folder))


def improvements_per_round(spark: SparkSession, folder: str) -> DataFrame:
    return routes.improvements_per_round(_links(spark, folder))


def weakly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return components.weakly_connected_components(_links(spark, folder))


def strongly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return components.strongly_connected_components(_links(spark, folder))


def vertex_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return pagerank.vertex_pagerank(_links(spark, folder))


# Jobs that write their outputs ----------------------------------------------------------
# Each run writes under a fresh folder below the session's checkpoint folder.

def rating_ingest(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return jobs.ingest_ratings(spark, tables.rating_lines(spark, folder),
                               scratch_path(spark, "rating-ingest"))


def edge_ingest(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return jobs.ingest_edges(spark, tables.edge_lines(spark, folder),
                             scratch_path(spark, "edge-ingest"))


def co_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return jobs.co_rating_job(spark, tables.rating_lines(spark, folder),
                              scratch_path(spark, "co-rating-job"), strict=False)


def co_rating_table_job(spark: SparkSession, folder: str) -> DataFrame:
    numbered = reports.write_co_ratings(_ratings(spark, folder),
                                        scratch_path(spark, "co-rating-report"))
    return numbered.select("item_1", "item_2", "line")


def shortest_path_job(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return jobs.shortest_path_job(spark, "HUB1", tables.edge_lines(spark, folder),
                                  scratch_path(spark, "shortest-path-job"), strict=False)


# Incremental maintenance ------------------------------------------------------------------
# Batches are cut by arrival time at quarter boundaries; each run starts a fresh table.

QUARTERS = [f"{y}-{m:02d}-01 00:00:00" for y in (2024, 2025, 2026, 2027) for m in (1, 4, 7, 10)][1:]


def histories_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.histories_upsert(spark, _ratings(spark, folder),
                                        scratch_path(spark, "histories"), QUARTERS)


def latest_rating_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.latest_rating_upsert(spark, _ratings(spark, folder),
                                            scratch_path(spark, "latest"), QUARTERS)


def co_rating_incremental(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return incremental.co_rating_incremental(spark, tables.rating_lines(spark, folder),
                                             scratch_path(spark, "co-ratings"))


# Deeper looks at both domains ------------------------------------------------------------

def cheapest_backbone(spark: SparkSession, folder: str) -> DataFrame:
    return backbone.cheapest_backbone(_links(spark, folder))


def closure_impact(spark: SparkSession, folder: str) -> DataFrame:
    return closures.closure_impact(_links(spark, folder))


def user_pair_overlap_topk(spark: SparkSession, folder: str) -> DataFrame:
    return companions.most_common_raters(_ratings(spark, folder))


def rating_periods(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.rating_periods(_ratings(spark, folder))


def next_movie_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.next_movie_transitions(_ratings(spark, folder))


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return backtest.recommendation_backtest(_ratings(spark, folder))


# Building blocks, each run on the tables ------------------------------------------------
# The route steps show round 3 of a search from HUB1: the state after two rounds, the
# candidates of the third, the best of them, the merged state and its improvement count.

def select_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.select_ratings(_ratings(spark, folder), "user_id", "movie_id", "rating")


def vertices(spark: SparkSession, folder: str) -> DataFrame:
    return graph.vertices(_links(spark, folder))


def format_co_ratings(spark: SparkSession, folder: str) -> DataFrame:
    co = ratings.co_ratings(_ratings(spark, folder))
    return reports.format_co_ratings(co).select("item_1", "item_2", "line")


def sort_co_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs in sort order, the order exposed as ``pos``."""
    return reports.co_rating_report_lines(_ratings(spark, folder)).select("pos", "item_1", "item_2")


def format_paths(spark: SparkSession, folder: str) -> DataFrame:
    return routes.format_paths(paths.shortest_paths(_links(spark, folder))).select("node", "line")


def sort_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Route rows in report order, the order exposed as ``pos``."""
    return routes.sorted_route_lines(_links(spark, folder)).select("pos", "node")


def store_histories(spark: SparkSession, folder: str) -> DataFrame:
    h = ratings.user_histories(_ratings(spark, folder))
    return ratings.store_histories(h, scratch_path(spark, "histories"))


def write_co_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report file, then read it back with each line's position in the file."""
    target = scratch_path(spark, "co-rating-report")
    reports.write_co_ratings(_ratings(spark, folder), target)
    return _read_report(spark, target)


def write_paths(spark: SparkSession, folder: str) -> DataFrame:
    target = scratch_path(spark, "route-report")
    reports.write_paths(paths.shortest_paths(_links(spark, folder)), target)
    return _read_report(spark, target)


def _read_report(spark: SparkSession, target: str) -> DataFrame:
    return lines.read_text_lines(spark, target).withColumnRenamed("line_no", "pos").select("pos", "line")


def _flat(state: DataFrame) -> DataFrame:
    from pyspark.sql import functions as F

    return state.select("source", "node", F.col("best.distance").alias("distance"),
                        F.col("best.hops").alias("hops"), F.col("best.path").alias("path"),
                        *(["round"] if "round" in state.columns else []))


def _round_two(spark: SparkSession, folder: str):
    from pyspark.sql import functions as F

    links = _links(spark, folder)
    state = paths.shortest_path_state(links, "HUB1", max_rounds=2).select(
        "source", "node", F.struct("distance", "hops", "path").alias("best"), "round")
    return links, state


def init_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex before the first round: the start at distance 0, the others unreached."""
    return paths.start_state(_links(spark, folder), "HUB1")


def relax_edges(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.sql import functions as F

    links, state = _round_two(spark, folder)
    frontier = state.where(F.col("round") == 2)
    return _flat(paths.relax_edges(frontier, paths.routing_edges(links)))


def best_candidates(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.sql import functions as F

    links, state = _round_two(spark, folder)
    cands = paths.relax_edges(state.where(F.col("round") == 2), paths.routing_edges(links))
    return _flat(paths.best_candidates(cands).withColumnRenamed("_new", "best"))


def merge_distances(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.sql import functions as F

    links, state = _round_two(spark, folder)
    cands = paths.relax_edges(state.where(F.col("round") == 2), paths.routing_edges(links))
    return _flat(paths.merge_distances(state, paths.best_candidates(cands), 3))


def count_improved(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.sql import functions as F

    merged = merge_distances(spark, folder)
    return merged.agg(F.lit(3).alias("round"), F.count_if(F.col("round") == 3).alias("improved"))


def finalize_paths(spark: SparkSession, folder: str) -> DataFrame:
    links = _links(spark, folder)
    state = paths.shortest_path_state(links, "HUB1")
    return paths.finalize_paths(state, links, "HUB1")
