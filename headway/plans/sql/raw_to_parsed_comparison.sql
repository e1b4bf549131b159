WITH raw AS (
  SELECT environment, feed_type, date_trunc('hour', "timestamp") AS hour, count(*) AS raw_files,
    sum(file_size_bytes) AS raw_bytes
  FROM {raw_object_manifest} r WHERE "timestamp" IS NOT NULL GROUP BY ALL
), parsed AS (
  SELECT environment, table_name, hour, count(*) AS files, sum(file_size_bytes) AS bytes
  FROM {parsed_object_manifest} p WHERE file_type = 'data' GROUP BY ALL
), joined AS (
  SELECT r.environment, r.feed_type, r.hour, r.raw_files, r.raw_bytes,
    coalesce(sum(p.files), 0) AS parsed_files, coalesce(sum(p.bytes), 0) AS parsed_bytes
  FROM raw r
  LEFT JOIN parsed p
    ON p.environment IS NOT DISTINCT FROM r.environment AND p.hour = r.hour
   AND (p.table_name = r.feed_type OR starts_with(p.table_name, r.feed_type || '__'))
  GROUP BY ALL
)
SELECT environment, feed_type, hour, raw_files, raw_bytes,
  CAST(parsed_files AS BIGINT) AS parsed_files, CAST(parsed_bytes AS BIGINT) AS parsed_bytes,
  round((raw_bytes - parsed_bytes) / nullif(raw_bytes, 0) * 100, 2) AS compression_pct
FROM joined
