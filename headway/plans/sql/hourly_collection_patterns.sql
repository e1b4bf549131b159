SELECT environment, feed_type, CAST(hour("timestamp") AS INTEGER) AS hour_of_day,
  count(*) AS file_count,
  round(avg(file_size_bytes), 2) AS avg_size_bytes,
  count(DISTINCT CAST("timestamp" AS DATE)) AS days
FROM {raw_object_manifest} r
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
