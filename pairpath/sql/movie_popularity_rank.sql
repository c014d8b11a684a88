WITH p AS (
  SELECT movie_id, count(DISTINCT user_id)::BIGINT AS raters, avg(rating)::DOUBLE AS mean_rating
  FROM movie_ratings WHERE rating IS NOT NULL GROUP BY 1
),
k AS (SELECT *, row_number() OVER (ORDER BY raters DESC, movie_id)::INT AS rank FROM p)
SELECT k.rank, k.movie_id, m.title, k.raters, k.mean_rating
FROM k LEFT JOIN movies m ON m.movie_id = k.movie_id WHERE k.rank <= 100
