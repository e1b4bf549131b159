-- Raw-file manifest: the parts of each raw object's name, where it has all of them.
SELECT
  generation,
  CASE WHEN bucket LIKE '%test%' THEN 'test' ELSE 'prod' END AS environment,
  CASE WHEN fits THEN parts[1] END AS feed_type,
  CASE WHEN fits THEN try_cast(substr(parts[4], 4) AS TIMESTAMPTZ) END AS "timestamp",
  CASE WHEN fits THEN coalesce(try(decode(from_base64(
      replace(replace(k, '-', '+'), '_', '/') || repeat('=', (4 - length(k) % 4) % 4)))), '') END AS feed_url,
  size_bytes AS file_size_bytes,
  updated AS created_time
FROM (
  SELECT *,
    len(parts) = 6 AND parts[1] <> '' AND parts[2] LIKE 'dt=_%' AND parts[3] LIKE 'hour=_%'
      AND parts[4] LIKE 'ts=_%' AND parts[5] LIKE 'base64url=_%' AND parts[6] <> '.json' AS fits,
    substr(parts[5], 11) AS k
  FROM (
    SELECT *, string_split(object_name, '/') AS parts FROM bucket_objects
    WHERE bucket LIKE '%raw%' AND object_name LIKE '%.json'
  ) named
) o
