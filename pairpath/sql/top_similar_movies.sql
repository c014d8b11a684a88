WITH cur AS (
  SELECT user_id, movie_id, arg_max(rating, (rated_at IS NOT NULL, rated_at, ingested_at, rating)) AS rating
  FROM movie_ratings WHERE rating IS NOT NULL GROUP BY 1, 2
),
p AS (
  SELECT a.movie_id AS i1, b.movie_id AS i2, count(*)::BIGINT AS n,
         sum(a.rating::BIGINT * b.rating) AS xy, sum(a.rating::BIGINT * a.rating) AS xx, sum(b.rating::BIGINT * b.rating) AS yy
  FROM cur a JOIN cur b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2
),
c AS (
  SELECT i1, i2, n, xy / (sqrt(xx::DOUBLE) * sqrt(yy::DOUBLE)) AS cosine FROM p WHERE n >= 2 AND xx <> 0 AND yy <> 0
),
b AS (SELECT i1 AS movie_id, i2 AS similar_movie, cosine, n FROM c UNION ALL SELECT i2, i1, cosine, n FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(cosine, 12) DESC, n DESC, similar_movie) AS rank FROM b)
SELECT movie_id, rank::INT AS rank, similar_movie, cosine, n AS common_users FROM r WHERE rank <= 10
