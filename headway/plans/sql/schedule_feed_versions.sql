WITH r AS (
  SELECT strptime(json_extract_string(file, '$.ts'), '%Y-%m-%dT%H:%M:%SZ') AS ts,
         json_extract_string(file, '$.config.url') AS feed_url,
         json_extract_string(file, '$.config.name') AS feed_name,
         json_extract_string(metadata, '$.hash') AS content_hash
  FROM parse_outcomes WHERE feed_type = 'gtfs_schedule'
), g AS (
  SELECT content_hash, feed_url, feed_name, min(ts) AS valid_from, max(ts) AS last_seen FROM r GROUP BY ALL
)
SELECT content_hash, feed_url, feed_name, valid_from,
       coalesce(lead(valid_from) OVER (PARTITION BY feed_url ORDER BY valid_from, content_hash, feed_name), last_seen) AS valid_to,
       to_base64(encode(feed_url)) AS b64_url
FROM g
