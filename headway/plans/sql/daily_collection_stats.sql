SELECT environment, feed_type, CAST("timestamp" AS DATE) AS collection_date,
  count(*) AS file_count,
  sum(file_size_bytes) AS total_bytes,
  count(DISTINCT feed_url) AS unique_urls,
  min("timestamp") AS first_ts,
  max("timestamp") AS last_ts,
  datesub('minute', min("timestamp"), max("timestamp")) AS active_minutes
FROM {raw_object_manifest} r
GROUP BY ALL
