SELECT environment, date_trunc('hour', created_time) AS write_hour,
  count(*) AS files, count(DISTINCT table_name) AS tables,
  round(sum(file_size_bytes) / 1048576.0, 2) AS total_mb
FROM {parsed_object_manifest} p
WHERE file_type = 'data'
GROUP BY ALL
