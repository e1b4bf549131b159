WITH raw AS (
  SELECT environment, feed_type, date_trunc('hour', "timestamp") AS hour, count(*) AS raw_files
  FROM {raw_object_manifest} r WHERE "timestamp" IS NOT NULL GROUP BY ALL
), parsed AS (
  SELECT DISTINCT environment, table_name, hour FROM {parsed_object_manifest} p WHERE file_type = 'data'
)
SELECT environment, feed_type, hour, raw_files FROM raw r
WHERE NOT EXISTS (
  SELECT 1 FROM parsed p
  WHERE p.environment IS NOT DISTINCT FROM r.environment AND p.hour = r.hour
    AND (p.table_name = r.feed_type OR starts_with(p.table_name, r.feed_type || '__')))
ORDER BY hour DESC, environment NULLS FIRST, feed_type NULLS FIRST
LIMIT 100
