WITH h AS (
  SELECT DISTINCT feed_type,
         date_trunc('hour', CAST(strptime(json_extract_string(file, '$.ts'), '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMPTZ)) AS hour
  FROM parse_outcomes
), b AS (SELECT feed_type, min(hour) AS lo, max(hour) AS hi FROM h WHERE hour IS NOT NULL GROUP BY feed_type),
e AS (SELECT feed_type, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM b)
SELECT e.feed_type, e.hour FROM e
WHERE EXISTS (SELECT 1 FROM h WHERE h.feed_type = e.feed_type AND CAST(h.hour AS DATE) = CAST(e.hour AS DATE))
  AND NOT EXISTS (SELECT 1 FROM h WHERE h.feed_type = e.feed_type AND h.hour = e.hour)
