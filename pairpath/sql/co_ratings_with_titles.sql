WITH r AS (
  SELECT user_id, movie_id, rating,
         row_number() OVER (PARTITION BY user_id ORDER BY movie_id, rating) AS pos
  FROM movie_ratings WHERE rating IS NOT NULL
),
c AS (
  SELECT a.movie_id AS item_1, b.movie_id AS item_2, count(*)::BIGINT AS pair_rows
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.pos < b.pos GROUP BY 1, 2
)
SELECT c.item_1, c.item_2, m1.title AS title_1, m2.title AS title_2, c.pair_rows
FROM c LEFT JOIN movies m1 ON m1.movie_id = c.item_1 LEFT JOIN movies m2 ON m2.movie_id = c.item_2
