WITH f AS (
  SELECT user_id, movie_id, min(rated_at) AS first FROM movie_ratings
  WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1, 2
),
s AS (SELECT movie_id, lead(movie_id) OVER (PARTITION BY user_id ORDER BY first, movie_id) AS next_movie FROM f),
u AS (SELECT movie_id, next_movie, count(*) AS users FROM s WHERE next_movie IS NOT NULL GROUP BY 1, 2)
SELECT movie_id, next_movie, users, users / sum(users) OVER (PARTITION BY movie_id) AS share FROM u
