SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, count(*)::BIGINT AS rows,
       count(rated_at)::BIGINT AS timed,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(rated_at) > 3600000000)::BIGINT AS late,
       max(floor((epoch_us(ingested_at) - epoch_us(rated_at)) / 1000000))::BIGINT AS max_delay_seconds
FROM movie_ratings GROUP BY 1
