SELECT environment, feed_type, CAST("timestamp" AS DATE) AS collection_date,
  count(DISTINCT date_trunc('hour', "timestamp")) AS hours_with_data,
  24 - count(DISTINCT date_trunc('hour', "timestamp")) AS missing_hours
FROM {raw_object_manifest} r
WHERE CAST("timestamp" AS DATE) >= DATE '2024-12-31' - INTERVAL 7 DAY
  AND CAST("timestamp" AS DATE) < DATE '2024-12-31'
GROUP BY ALL
HAVING count(DISTINCT date_trunc('hour', "timestamp")) < 21
