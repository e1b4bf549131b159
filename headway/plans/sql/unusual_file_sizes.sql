WITH s AS (
  SELECT environment, feed_type, feed_url, avg(file_size_bytes) AS mu, stddev_samp(file_size_bytes) AS sd
  FROM {raw_object_manifest} r GROUP BY ALL
), z AS (
  SELECT r.generation, r.feed_type, r.feed_url, r.file_size_bytes, (r.file_size_bytes - s.mu) / s.sd AS z_score
  FROM {raw_object_manifest} r
  JOIN s ON r.environment IS NOT DISTINCT FROM s.environment AND r.feed_type IS NOT DISTINCT FROM s.feed_type
        AND r.feed_url IS NOT DISTINCT FROM s.feed_url
  WHERE s.sd IS NOT NULL AND s.sd <> 0
)
SELECT CAST(row_number() OVER (ORDER BY abs(z_score) DESC, generation) AS INTEGER) AS rank,
  generation, feed_type, feed_url, file_size_bytes, z_score
FROM z ORDER BY rank LIMIT 20
