WITH v AS (
  SELECT b64_url, content_hash, valid_from, valid_to,
         lead(valid_from) OVER (PARTITION BY b64_url ORDER BY valid_from, valid_to, content_hash) AS next_from
  FROM {schedule_feed_versions}
)
SELECT b64_url, content_hash, valid_from, valid_to, 'empty' AS problem FROM v WHERE valid_from >= valid_to
UNION ALL
SELECT b64_url, content_hash, valid_from, valid_to, 'overlap' FROM v WHERE next_from IS NOT NULL AND valid_to > next_from
