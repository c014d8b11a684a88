WITH r AS (
  SELECT user_id, movie_id, rating,
         row_number() OVER (PARTITION BY user_id ORDER BY movie_id, rating) AS pos
  FROM movie_ratings WHERE rating IS NOT NULL
),
g AS (
  SELECT a.movie_id AS item_1, b.movie_id AS item_2,
         '(' || a.movie_id || ',' || b.movie_id || ')' || chr(9) || '[' ||
         string_agg('(' || a.user_id || ',' || a.rating || ',' || b.rating || ')', ','
                    ORDER BY a.user_id, a.rating, b.rating) || ']' AS line
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.pos < b.pos
  GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY item_1, item_2)::BIGINT AS pos, item_1, item_2 FROM g
