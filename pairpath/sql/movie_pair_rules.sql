WITH s AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings WHERE rating IS NOT NULL),
total AS (SELECT count(DISTINCT user_id) AS n FROM s),
n AS (SELECT movie_id, count(*) AS n FROM s GROUP BY 1),
c AS (SELECT a.movie_id AS x, b.movie_id AS y, count(*)::BIGINT AS k
      FROM s a JOIN s b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT c.x AS antecedent, c.y AS consequent, c.k AS pair_users, c.k / na.n AS confidence,
       (c.k / na.n) / (nb.n / total.n) AS lift
FROM c JOIN n na ON na.movie_id = c.x JOIN n nb ON nb.movie_id = c.y, total
