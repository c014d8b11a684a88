"""Sketches, approximate searches and sampling over the ratings.

* distinct raters per movie: HyperLogLog++ (``approx_count_distinct``), merged from
  per-task sketches, so no movie's raters are ever gathered in one place;
* rating quantiles per movie: the Greenwald-Khanna summary of ``percentile_approx``;
* similar movies: MinHash signatures with banded locality-sensitive hashing, candidates
  then checked exactly;
* stratified sample: a per-row hash decides, and only the rows near each movie's cut-off
  are ranked, so even the largest movie is sampled without a whole-movie sort.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairpath.operators.similarity import _pair_overlaps, rater_sets

# Relative standard deviation of the HyperLogLog++ sketch: 1% keeps every estimate
# within 5% of the exact count with a wide margin.
DISTINCT_RSD = 0.01


def approx_distinct_raters(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct raters (non-NULL rating) per movie."""
    return ratings.where(F.col("rating").isNotNull()).groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("estimated_users")
    )


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile rating per movie; rank error at most n / accuracy."""
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return ratings.where(F.col("rating").isNotNull()).groupBy("movie_id").agg(q.alias("q")).select(
        "movie_id", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def approx_top_co_rated_pairs(ratings: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` pairs of different movies by distinct co-raters, ranked.

    Co-rater counts are summed per pair after a per-user self-join; a top-k report keeps
    only ``top`` rows per partition before the final merge.
    """
    common, _ = _pair_overlaps(ratings)
    leaders = common.orderBy(F.col("common_users").desc(), "item_1", "item_2").limit(top)
    w = Window.orderBy(F.col("common_users").desc(), "item_1", "item_2")
    return leaders.select(
        F.row_number().over(w).cast("int").alias("rank"), "item_1", "item_2",
        F.col("common_users").cast("double").alias("est_users"),
    )


def minhash_signatures(sets: DataFrame, num_hashes: int, seed: int = 17) -> DataFrame:
    """(movie_id, sig array<bigint>): per-movie minimum of ``num_hashes`` seeded hashes."""
    mins = [F.min(F.xxhash64(F.lit(seed + i), F.col("user_id"))).alias(f"h{i}") for i in range(num_hashes)]
    agg = sets.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), *mins)
    return agg.select("movie_id", "n", F.array(*[F.col(f"h{i}") for i in range(num_hashes)]).alias("sig"))


def minhash_similar_movies(ratings: DataFrame, bands: int = 60, rows: int = 3,
                           min_common: int = 5, threshold: float = 0.5) -> DataFrame:
    """Pairs of movies whose rater sets overlap highly (Jaccard), found with MinHash LSH.

    Two movies become candidates when all ``rows`` signature values of some band agree;
    with 60 bands of 3 a pair at Jaccard 0.6 is missed with probability below 1e-6.
    Likely candidates are then checked against the exact rater sets, and pairs with Jaccard at
    least ``threshold`` are kept with their exact value as the estimate. Movies with
    fewer than ``min_common`` raters cannot reach ``min_common`` common raters and are
    left out of the search.
    """
    sets = rater_sets(ratings)
    sig = minhash_signatures(sets, bands * rows).where(F.col("n") >= min_common)
    banded = sig.select(
        "movie_id", "n",
        F.posexplode(F.transform(
            F.sequence(F.lit(0), F.lit(bands - 1)),
            lambda b: F.xxhash64(F.slice(F.col("sig"), b * rows + 1, rows)),
        )).alias("band", "bucket"),
    )
    a, b = banded.alias("a"), banded.alias("b")
    # A pair at Jaccard >= threshold has set sizes within that ratio of each other.
    sized = (F.col("a.n") >= F.lit(threshold) * F.col("b.n")) & (F.col("b.n") >= F.lit(threshold) * F.col("a.n"))
    candidates = a.join(
        b,
        (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.movie_id") < F.col("b.movie_id")) & sized,
    ).select(
        F.col("a.movie_id").alias("item_1"), F.col("b.movie_id").alias("item_2"),
        F.col("a.n").alias("n1"), F.col("b.n").alias("n2"),
    ).distinct()
    # The share of equal signature values estimates the Jaccard overlap. Pairs six standard
    # deviations below the threshold are dropped before any rater set is read.
    hashes = bands * rows
    least = hashes * threshold - 6 * math.sqrt(hashes * threshold * (1 - threshold))
    equal = F.size(F.filter(F.zip_with("sig_1", "sig_2", lambda x, y: x == y), lambda same: same))
    candidates = (
        candidates.join(sig.select(F.col("movie_id").alias("item_1"), F.col("sig").alias("sig_1")), "item_1")
        .join(sig.select(F.col("movie_id").alias("item_2"), F.col("sig").alias("sig_2")), "item_2")
        .where(equal >= least).drop("sig_1", "sig_2")
    )
    left = candidates.join(sets.withColumnRenamed("movie_id", "item_1"), "item_1")
    common = left.join(
        sets.select(F.col("movie_id").alias("item_2"), "user_id"), ["item_2", "user_id"]
    ).groupBy("item_1", "item_2", "n1", "n2").agg(F.count(F.lit(1)).alias("c"))
    jaccard = F.col("c") / (F.col("n1") + F.col("n2") - F.col("c"))
    return common.select("item_1", "item_2", jaccard.alias("jaccard_estimate")).where(
        F.col("jaccard_estimate") >= threshold
    )


def stratified_rating_sample(ratings: DataFrame, fraction: float = 0.1, seed: int = 42,
                             spread: float = 6.0) -> DataFrame:
    """Reproducible per-movie sample of k = max(1, round(fraction * n)) rows of each movie.

    Every row gets a uniform value u from a seeded hash of its columns. A movie's sample
    is its k rows with the least u. Rows with u clearly below the expected cut-off are
    taken and rows clearly above it are not; only the band of width ``spread`` standard
    deviations around the cut-off is ranked, which is about sqrt(n) rows per movie.
    Movies whose k-th row falls outside the band (rare) are ranked whole.
    """
    cols = ["user_id", "movie_id", "rating", "rated_at", "ingested_at"]
    u = (F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 53)) / F.lit(float(1 << 53)))
    rows = ratings.select(*cols, u.alias("_u"))
    sizes = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"))
    k = F.greatest(F.lit(1), F.round(F.col("_n") * F.lit(fraction))).cast("bigint")
    sd = F.sqrt(F.lit(fraction * (1 - fraction)) / F.col("_n"))
    limits = sizes.select(
        "movie_id", "_n", k.alias("_k"),
        (F.lit(fraction) - F.lit(spread) * sd - F.lit(1.0) / F.col("_n")).alias("_lo"),
        (F.lit(fraction) + F.lit(spread) * sd + F.lit(1.0) / F.col("_n")).alias("_hi"),
    )
    tagged = rows.join(limits, "movie_id")
    below = tagged.groupBy("movie_id").agg(
        F.count(F.when(F.col("_u") < F.col("_lo"), 1)).alias("_below"),
        F.count(F.when((F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi")), 1)).alias("_band"),
    )
    checked = limits.join(below, "movie_id")
    fits = (F.col("_below") <= F.col("_k")) & (F.col("_k") <= F.col("_below") + F.col("_band"))
    plan = checked.select("movie_id", "_k", "_below", fits.alias("_fits"))
    tagged = tagged.join(plan.select("movie_id", "_below", "_fits"), "movie_id")
    sure = tagged.where(F.col("_fits") & (F.col("_u") < F.col("_lo")))
    band = tagged.where(F.col("_fits") & (F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi")))
    order = Window.partitionBy("movie_id").orderBy("_u", *cols)
    picked_band = band.withColumn("_r", F.row_number().over(order)).where(
        F.col("_r") <= F.col("_k") - F.col("_below")
    )
    whole = tagged.where(~F.col("_fits")).withColumn("_r", F.row_number().over(order)).where(
        F.col("_r") <= F.col("_k")
    )
    return sure.select(*cols).unionByName(picked_band.select(*cols)).unionByName(whole.select(*cols))
