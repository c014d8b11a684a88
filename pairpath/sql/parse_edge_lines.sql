WITH c AS (
  SELECT file_name, line_no,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',') AS parts
  FROM edge_lines
),
w AS (
  SELECT *, len(parts) AS n,
         CASE WHEN regexp_full_match(regexp_replace(parts[3], '^ +| +$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(parts[3], '^ +| +$', '', 'g') AS BIGINT) END AS wt
  FROM c
),
v AS (SELECT *, n >= 2 AND (n <> 3 OR (wt IS NOT NULL AND wt >= 1)) AS valid FROM w)
SELECT file_name, line_no, valid,
       CASE WHEN valid THEN parts[1] END AS src,
       CASE WHEN valid THEN parts[2] END AS dst,
       CASE WHEN valid AND n = 3 THEN wt END AS weight
FROM v
