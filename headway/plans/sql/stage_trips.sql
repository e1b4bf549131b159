WITH t AS (
  SELECT regexp_replace(file_name, '\.jsonl\.gz$', '') AS b64_url, dt, hour,
         CAST(metadata.line_number AS INTEGER) AS line_number,
         json_extract_string(record, '$.trip_id') AS trip_id,
         json_extract_string(record, '$.route_id') AS route_id,
         json_extract_string(record, '$.service_id') AS service_id,
         json_extract_string(record, '$.direction_id') AS direction_id,
         json_extract_string(record, '$.shape_id') AS shape_id,
         json_extract_string(record, '$.trip_headsign') AS trip_headsign
  FROM gtfs_trips
), r AS (
  SELECT regexp_replace(file_name, '\.jsonl\.gz$', '') AS b64_url, dt, hour,
         json_extract_string(record, '$.route_id') AS route_id,
         json_extract_string(record, '$.route_short_name') AS route_short_name,
         json_extract_string(record, '$.route_long_name') AS route_long_name,
         json_extract_string(record, '$.route_type') AS route_type,
         row_number() OVER (PARTITION BY file_name, dt, hour, json_extract_string(record, '$.route_id')
                            ORDER BY metadata.line_number) AS rn
  FROM gtfs_routes
)
SELECT t.b64_url, t.dt, t.line_number, t.trip_id, t.route_id, t.service_id, t.direction_id, t.shape_id,
       t.trip_headsign, r.route_short_name, r.route_long_name, r.route_type
FROM t LEFT JOIN r ON r.rn = 1 AND r.b64_url = t.b64_url AND r.dt = t.dt AND r.hour = t.hour AND r.route_id = t.route_id
