SELECT feed_type, count(*) AS hours,
  round(avg(compression_pct), 2) AS avg_compression_pct,
  round(sum(raw_bytes) / 1048576.0, 2) AS total_raw_mb,
  round(sum(parsed_bytes) / 1048576.0, 2) AS total_parsed_mb
FROM {raw_to_parsed_comparison} c
WHERE environment = 'prod' AND CAST(hour AS DATE) >= DATE '2024-12-31' - INTERVAL 30 DAY AND raw_bytes > 0
GROUP BY ALL
