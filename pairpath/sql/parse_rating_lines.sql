WITH f AS (
  SELECT file_name, line_no, string_split(line, '::') AS parts,
         regexp_replace(string_split(line, '::')[3], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS r
  FROM rating_lines
),
v AS (
  SELECT *, len(parts) >= 3 AND regexp_full_match(coalesce(r, ''), '[+-]?[0-9]+')
            AND TRY_CAST(r AS INTEGER) IS NOT NULL AS valid
  FROM f
)
SELECT file_name, line_no, valid,
       CASE WHEN valid THEN parts[1] END AS user_id,
       CASE WHEN valid THEN parts[2] END AS movie_id,
       CASE WHEN valid THEN TRY_CAST(r AS INTEGER) END AS rating
FROM v
