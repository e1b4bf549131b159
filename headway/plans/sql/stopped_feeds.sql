SELECT environment, feed_type, feed_url, max("timestamp") AS last_seen, count(*) AS total_files,
  datesub('hour', max("timestamp"), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS hours_since_last
FROM {raw_object_manifest} r
GROUP BY ALL
HAVING datesub('hour', max("timestamp"), TIMESTAMPTZ '2025-01-01 00:00:00+00') > 24
