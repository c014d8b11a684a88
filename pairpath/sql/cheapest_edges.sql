SELECT src, dst, min(weight) AS weight, count(*)::BIGINT AS copies FROM links WHERE weight IS NOT NULL GROUP BY 1, 2
