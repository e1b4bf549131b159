WITH hours AS (
  SELECT DISTINCT environment, feed_type, date_trunc('hour', "timestamp") AS h
  FROM {raw_object_manifest} r WHERE "timestamp" IS NOT NULL
), bounds AS (
  SELECT environment, feed_type, min(h) AS lo, max(h) AS hi FROM hours GROUP BY ALL
), expected AS (
  SELECT environment, feed_type, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM bounds
)
SELECT e.environment, e.feed_type, e.h AS missing_hour
FROM expected e
WHERE NOT EXISTS (
  SELECT 1 FROM hours x
  WHERE x.environment IS NOT DISTINCT FROM e.environment
    AND x.feed_type IS NOT DISTINCT FROM e.feed_type AND x.h = e.h)
