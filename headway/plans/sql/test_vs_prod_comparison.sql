WITH daily AS (
  SELECT environment, feed_type, CAST("timestamp" AS DATE) AS d, count(*) AS files, sum(file_size_bytes) AS bytes
  FROM {raw_object_manifest} r GROUP BY ALL
)
SELECT t.feed_type, t.d AS collection_date,
  t.files AS test_files, p.files AS prod_files, t.files - p.files AS count_diff,
  t.bytes AS test_bytes, p.bytes AS prod_bytes,
  round((t.bytes - p.bytes) / 1048576.0, 2) AS size_diff_mb
FROM daily t
LEFT JOIN daily p
  ON p.environment = 'prod' AND p.feed_type IS NOT DISTINCT FROM t.feed_type AND p.d IS NOT DISTINCT FROM t.d
WHERE t.environment = 'test'
