WITH d AS (SELECT DISTINCT * FROM movie_ratings)
SELECT 'null_rating' AS kind, (SELECT count(*) FROM movie_ratings WHERE rating IS NULL)::BIGINT AS rows
UNION ALL SELECT 'out_of_range', (SELECT count(*) FROM movie_ratings WHERE rating < 0 OR rating > 10)
UNION ALL SELECT 'null_rated_at', (SELECT count(*) FROM movie_ratings WHERE rated_at IS NULL)
UNION ALL SELECT 'repeat', (SELECT count(*) FROM movie_ratings) - (SELECT count(*) FROM d)
UNION ALL SELECT 'rerated', (SELECT count(*) FROM d) - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM movie_ratings))
UNION ALL SELECT 'orphan_movie', (SELECT count(*) FROM movie_ratings r WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id))
UNION ALL SELECT 'late', (SELECT count(*) FROM movie_ratings WHERE epoch_us(ingested_at) - epoch_us(rated_at) > 3600000000)
