WITH cur AS (
  SELECT user_id, movie_id, max((rated_at IS NOT NULL, rated_at, ingested_at, rating)) AS w,
         arg_max(rating, (rated_at IS NOT NULL, rated_at, ingested_at, rating)) AS rating,
         arg_max(coalesce(rated_at, TIMESTAMP '0001-01-01'), (rated_at IS NOT NULL, rated_at, ingested_at, rating)) AS given,
         arg_max(ingested_at, (rated_at IS NOT NULL, rated_at, ingested_at, rating)) AS came
  FROM movie_ratings WHERE rating IS NOT NULL GROUP BY 1, 2
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY given DESC, came DESC, movie_id DESC) AS place,
         count(*) OVER (PARTITION BY user_id) AS n FROM cur
),
hidden AS (SELECT user_id, movie_id, rating FROM o WHERE place = 1 AND n > 1),
known AS (SELECT user_id, movie_id, rating FROM o WHERE place > 1 OR n = 1),
sim AS (
  SELECT a.movie_id AS i, b.movie_id AS j,
         sum(a.rating::BIGINT * b.rating) / (sqrt(sum(a.rating::BIGINT * a.rating)::DOUBLE) * sqrt(sum(b.rating::BIGINT * b.rating)::DOUBLE)) AS cosine
  FROM known a JOIN known b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2
  HAVING count(*) >= 2 AND sum(a.rating::BIGINT * b.rating) > 0
)
SELECT h.user_id, h.movie_id, h.rating, sum(s.cosine * k.rating) / sum(s.cosine) AS predicted
FROM hidden h LEFT JOIN (known k JOIN sim s ON k.movie_id = s.j) ON k.user_id = h.user_id AND s.i = h.movie_id
GROUP BY 1, 2, 3
