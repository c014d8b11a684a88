WITH cur AS (
  SELECT user_id, movie_id, arg_max(rating, (rated_at IS NOT NULL, rated_at, ingested_at, rating)) AS rating
  FROM movie_ratings WHERE rating IS NOT NULL GROUP BY 1, 2
),
p AS (
  SELECT a.movie_id AS item_1, b.movie_id AS item_2, count(*)::BIGINT AS n,
         sum(a.rating::BIGINT * b.rating) AS xy, sum(a.rating::BIGINT * a.rating) AS xx, sum(b.rating::BIGINT * b.rating) AS yy
  FROM cur a JOIN cur b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2
)
SELECT item_1, item_2, n AS common_users,
       CASE WHEN xx <> 0 AND yy <> 0 THEN xy / (sqrt(xx::DOUBLE) * sqrt(yy::DOUBLE)) END AS cosine
FROM p WHERE n >= 2
