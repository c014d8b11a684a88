SELECT user_id, count(*)::BIGINT AS rows,
       count(DISTINCT CASE WHEN rating IS NOT NULL THEN movie_id END)::BIGINT AS movies,
       min(rated_at) AS first_rated, max(rated_at) AS last_rated, avg(rating)::DOUBLE AS mean_rating
FROM movie_ratings GROUP BY 1
