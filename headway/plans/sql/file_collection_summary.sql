SELECT environment, feed_type,
  count(*) AS total_files,
  sum(file_size_bytes) AS total_size_bytes,
  round(sum(file_size_bytes) / 1048576.0, 2) AS total_size_mb,
  round(avg(file_size_bytes), 2) AS avg_size_bytes,
  min(file_size_bytes) AS min_size_bytes,
  max(file_size_bytes) AS max_size_bytes,
  min("timestamp") AS first_collection,
  max("timestamp") AS last_collection,
  count(DISTINCT feed_url) AS unique_urls,
  count(DISTINCT CAST("timestamp" AS DATE)) AS days_with_data
FROM {raw_object_manifest} r
GROUP BY environment, feed_type
