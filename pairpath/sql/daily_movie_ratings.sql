SELECT movie_id, CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*)::BIGINT AS rows,
       count(rating)::BIGINT AS ratings, avg(rating)::DOUBLE AS mean_rating
FROM movie_ratings WHERE rated_at IS NOT NULL GROUP BY 1, 2
