WITH s AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings WHERE rating IS NOT NULL)
SELECT a.movie_id AS item_1, b.movie_id AS item_2, count(*)::BIGINT AS users
FROM s a JOIN s b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY 1, 2 HAVING count(*) >= 20
