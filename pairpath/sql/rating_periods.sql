WITH g AS (
  SELECT user_id, movie_id, rated_at, arg_max(rating, (ingested_at, rating)) AS rating
  FROM movie_ratings WHERE rating IS NOT NULL GROUP BY 1, 2, 3
),
c AS (
  SELECT *, lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY rated_at NULLS FIRST) AS before FROM g
)
SELECT user_id, movie_id, row_number() OVER w::INT AS period, rating, rated_at AS valid_from, lead(rated_at) OVER w AS valid_to
FROM c WHERE before IS NULL OR before <> rating
WINDOW w AS (PARTITION BY user_id, movie_id ORDER BY rated_at NULLS FIRST)
