WITH v AS (SELECT src AS node FROM links UNION SELECT dst FROM links),
e AS (SELECT * FROM links WHERE weight IS NOT NULL)
SELECT v.node,
  (SELECT count(*) FROM e WHERE e.src = v.node)::BIGINT AS out_edges,
  (SELECT count(*) FROM e WHERE e.dst = v.node)::BIGINT AS in_edges,
  (SELECT count(DISTINCT dst) FROM e WHERE e.src = v.node)::BIGINT AS out_neighbors,
  (SELECT count(DISTINCT src) FROM e WHERE e.dst = v.node)::BIGINT AS in_neighbors
FROM v
