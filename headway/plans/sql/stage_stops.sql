SELECT regexp_replace(file_name, '\.jsonl\.gz$', '') AS b64_url, dt, hour,
       CAST(metadata.line_number AS INTEGER) AS line_number,
       json_extract_string(record, '$.stop_id') AS stop_id,
       trim(json_extract_string(record, '$.stop_name')) AS stop_name,
       TRY_CAST(trim(json_extract_string(record, '$.stop_lat')) AS DOUBLE) AS stop_lat,
       TRY_CAST(trim(json_extract_string(record, '$.stop_lon')) AS DOUBLE) AS stop_lon
FROM gtfs_stops
