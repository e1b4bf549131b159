SELECT environment, feed_type, feed_url,
  count(*) AS file_count,
  round(sum(file_size_bytes) / 1048576.0, 2) AS total_size_mb,
  round(avg(file_size_bytes), 2) AS avg_size_bytes,
  min("timestamp") AS first_seen,
  max("timestamp") AS last_seen,
  count(DISTINCT CAST("timestamp" AS DATE)) AS days_active
FROM {raw_object_manifest} r
GROUP BY ALL
