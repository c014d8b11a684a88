WITH s AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings WHERE rating IS NOT NULL),
n AS (SELECT movie_id, count(*) AS n FROM s GROUP BY 1),
c AS (SELECT a.movie_id AS item_1, b.movie_id AS item_2, count(*)::BIGINT AS common_users
      FROM s a JOIN s b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2)
SELECT c.item_1, c.item_2, c.common_users, (n1.n + n2.n - c.common_users)::BIGINT AS union_users,
       c.common_users / (n1.n + n2.n - c.common_users) AS jaccard
FROM c JOIN n n1 ON n1.movie_id = c.item_1 JOIN n n2 ON n2.movie_id = c.item_2
