SELECT r.movie_id, count(*)::BIGINT AS rows, count(DISTINCT r.user_id)::BIGINT AS users,
       coalesce(bool_or(regexp_full_match(r.movie_id, '[0-9]+') AND length(r.movie_id) < 7
                AND EXISTS (SELECT 1 FROM movies m2 WHERE m2.movie_id = lpad(r.movie_id, 7, '0'))), false) AS padded_match
FROM movie_ratings r WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
GROUP BY 1
