SELECT 'declaration' AS kind, (SELECT count(*) FROM links WHERE weight IS NULL)::BIGINT AS rows
UNION ALL SELECT 'self_loop', (SELECT count(*) FROM links WHERE src = dst AND weight IS NOT NULL)
UNION ALL SELECT 'repeat', (SELECT count(*) FROM links) - (SELECT count(*) FROM (SELECT DISTINCT * FROM links))
UNION ALL SELECT 'parallel', (SELECT count(*) FROM (SELECT src, dst FROM links WHERE weight IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT weight) >= 2))
UNION ALL SELECT 'below_one', (SELECT count(*) FROM links WHERE weight < 1)
UNION ALL SELECT 'over_int', (SELECT count(*) FROM links WHERE weight > 2147483647)
