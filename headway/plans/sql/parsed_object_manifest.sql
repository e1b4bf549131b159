-- Parsed-file manifest: decode parsed object names of the parsed buckets.
SELECT
  generation,
  CASE WHEN bucket LIKE '%test%' THEN 'test' ELSE 'prod' END AS environment,
  split_part(object_name, '/', 1) AS table_name,
  try_cast(regexp_extract(object_name, '(^|/)dt=([^/]+)/', 2) AS DATE) AS date,
  try_cast(regexp_extract(object_name, '(^|/)hour=([^/]+)/', 2) AS TIMESTAMPTZ) AS hour,
  coalesce(try(decode(from_base64(
      replace(replace(k, '-', '+'), '_', '/') || repeat('=', (4 - length(k) % 4) % 4)))), '') AS feed_url,
  object_name AS file_path,
  size_bytes AS file_size_bytes,
  updated AS created_time,
  CASE WHEN regexp_matches(split_part(object_name, '/', 1), '__(parse_)?outcomes$') THEN 'outcomes'
       WHEN object_name LIKE '%.jsonl.gz' THEN 'data' ELSE 'other' END AS file_type
FROM (
  SELECT *, regexp_replace(regexp_extract(object_name, '([^/]*)$', 1), '\.jsonl\.gz$', '') AS k
  FROM bucket_objects
  WHERE bucket LIKE '%parsed%'
    AND NOT (object_name LIKE 'dagster/%' OR object_name LIKE 'raw\_files\_list/%' ESCAPE '\'
             OR object_name LIKE 'parsed\_and\_grouped\_files/%' ESCAPE '\')
) o
