SELECT environment, table_name, file_type,
  count(*) AS total_files,
  sum(file_size_bytes) AS total_size_bytes,
  round(sum(file_size_bytes) / 1048576.0, 2) AS total_size_mb,
  min(date) AS first_date, max(date) AS last_date,
  count(DISTINCT hour) AS unique_hours,
  count(DISTINCT feed_url) AS unique_urls
FROM {parsed_object_manifest} p
GROUP BY ALL
