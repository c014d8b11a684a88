WITH cur AS (
  SELECT user_id, movie_id, arg_max(rating, (rated_at IS NOT NULL, rated_at, ingested_at, rating)) AS rating
  FROM movie_ratings WHERE rating IS NOT NULL GROUP BY 1, 2
),
p AS (
  SELECT a.movie_id AS item_1, b.movie_id AS item_2, count(*)::BIGINT AS n,
         sum(a.rating)::HUGEINT AS sx, sum(b.rating)::HUGEINT AS sy,
         sum(a.rating::BIGINT * a.rating)::HUGEINT AS sxx, sum(b.rating::BIGINT * b.rating)::HUGEINT AS syy,
         sum(a.rating::BIGINT * b.rating)::HUGEINT AS sxy
  FROM cur a JOIN cur b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2
)
SELECT item_1, item_2, n AS common_users,
       CASE WHEN n * sxx - sx * sx <> 0 AND n * syy - sy * sy <> 0 THEN
         (n * sxy - sx * sy)::DOUBLE / (sqrt((n * sxx - sx * sx)::DOUBLE) * sqrt((n * syy - sy * sy)::DOUBLE)) END AS pearson
FROM p WHERE n >= 3
