SELECT environment, feed_type, CAST("timestamp" AS DATE) AS collection_date,
  count(*) AS file_count,
  round(avg(file_size_bytes), 2) AS avg_size,
  round(stddev_samp(file_size_bytes), 2) AS stddev_size,
  min(file_size_bytes) AS min_size,
  max(file_size_bytes) AS max_size,
  CAST(quantile_disc(file_size_bytes, 0.5) AS BIGINT) AS median_size
FROM {raw_object_manifest} r
GROUP BY ALL
