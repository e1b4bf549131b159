SELECT environment, feed_type, feed_url, "timestamp", count(*) AS file_count
FROM {raw_object_manifest} r
GROUP BY ALL
HAVING count(*) > 1
