WITH p AS (SELECT * FROM {parsed_object_manifest} x),
data AS (
  SELECT DISTINCT environment, table_name, hour, feed_url FROM p WHERE file_type = 'data'
), outcomes AS (
  SELECT DISTINCT environment, regexp_replace(table_name, '__(parse_)?outcomes$', '') AS feed_type, hour, feed_url
  FROM p WHERE file_type = 'outcomes'
)
SELECT d.* FROM data d
WHERE NOT EXISTS (
  SELECT 1 FROM outcomes o
  WHERE o.environment IS NOT DISTINCT FROM d.environment AND o.hour IS NOT DISTINCT FROM d.hour
    AND o.feed_url IS NOT DISTINCT FROM d.feed_url
    AND (d.table_name = o.feed_type OR starts_with(d.table_name, o.feed_type || '__')))
