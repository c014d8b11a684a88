SELECT movie_id, rating, count(*)::BIGINT AS rows FROM movie_ratings WHERE rating IS NOT NULL GROUP BY 1, 2
