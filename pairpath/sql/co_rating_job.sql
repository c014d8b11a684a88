WITH f AS (
  SELECT string_split(line, '::') AS parts,
         regexp_replace(string_split(line, '::')[3], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS r
  FROM rating_lines
),
ok AS (
  SELECT parts[1] AS user_id, parts[2] AS movie_id, TRY_CAST(r AS INTEGER) AS rating FROM f
  WHERE len(parts) >= 3 AND regexp_full_match(coalesce(r, ''), '[+-]?[0-9]+') AND TRY_CAST(r AS INTEGER) IS NOT NULL
),
p AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY movie_id, rating) AS pos FROM ok)
SELECT a.movie_id AS item_1, b.movie_id AS item_2,
       '(' || a.movie_id || ',' || b.movie_id || ')' || chr(9) || '[' ||
       string_agg('(' || a.user_id || ',' || a.rating || ',' || b.rating || ')', ','
                  ORDER BY a.user_id, a.rating, b.rating) || ']' AS line
FROM p a JOIN p b ON a.user_id = b.user_id AND a.pos < b.pos
GROUP BY 1, 2
