SELECT node, count(*)::BIGINT AS degree_rows FROM (
  SELECT src AS node FROM links UNION ALL SELECT dst FROM links WHERE dst <> src
) GROUP BY 1
