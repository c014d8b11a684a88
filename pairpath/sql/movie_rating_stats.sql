SELECT movie_id, count(*)::BIGINT AS rows, count(rating)::BIGINT AS ratings,
       count(DISTINCT CASE WHEN rating IS NOT NULL THEN user_id END)::BIGINT AS users,
       avg(rating)::DOUBLE AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM movie_ratings GROUP BY 1
