SELECT user_id, movie_id, rating, rated_at, ingested_at, count(*)::BIGINT AS copies
FROM movie_ratings GROUP BY ALL HAVING count(*) >= 2
