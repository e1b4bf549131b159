SELECT CAST(row_number() OVER (ORDER BY file_count DESC, environment NULLS FIRST, feed_type NULLS FIRST,
                               feed_url NULLS FIRST) AS INTEGER) AS rank,
  environment, feed_type, feed_url, file_count, total_size_mb
FROM (
  SELECT environment, feed_type, feed_url, count(*) AS file_count,
    round(sum(file_size_bytes) / 1048576.0, 2) AS total_size_mb
  FROM {raw_object_manifest} r GROUP BY ALL
) g
ORDER BY rank
LIMIT 10
