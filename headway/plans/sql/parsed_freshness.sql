SELECT environment, table_name, max(hour) AS latest_hour,
  datesub('hour', max(hour), TIMESTAMPTZ '2025-01-01 00:00:00+00') AS hours_behind
FROM {parsed_object_manifest} p
WHERE file_type = 'data'
GROUP BY ALL
HAVING datesub('hour', max(hour), TIMESTAMPTZ '2025-01-01 00:00:00+00') > 24
