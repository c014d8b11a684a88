WITH t AS (
  SELECT user_id, movie_id, rated_at,
         CASE WHEN lag(rated_at) OVER w IS NULL
                OR epoch_us(rated_at) - epoch_us(lag(rated_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
  FROM movie_ratings WHERE rated_at IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)
),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM t)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end,
       count(*)::BIGINT AS rows, count(DISTINCT movie_id)::BIGINT AS movies
FROM s GROUP BY user_id, sid
