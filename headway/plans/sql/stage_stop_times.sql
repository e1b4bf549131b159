WITH r AS (
  SELECT regexp_replace(file_name, '\.jsonl\.gz$', '') AS b64_url, dt,
         CAST(metadata.line_number AS INTEGER) AS line_number,
         json_extract_string(record, '$.trip_id') AS trip_id,
         json_extract_string(record, '$.stop_id') AS stop_id,
         json_extract_string(record, '$.stop_sequence') AS stop_sequence,
         trim(json_extract_string(record, '$.arrival_time')) AS a,
         trim(json_extract_string(record, '$.departure_time')) AS d,
         json_extract_string(record, '$.timepoint') AS timepoint
  FROM gtfs_stop_times
)
SELECT b64_url, dt, line_number, trip_id, stop_id, stop_sequence,
       TRY_CAST(trim(stop_sequence) AS INTEGER) AS stop_seq_int,
       CASE WHEN regexp_full_match(a, '(\d+):(\d{1,2}):(\d{1,2})')
            THEN CAST(regexp_extract(a, '^(\d+):', 1) AS BIGINT) * 3600
               + CAST(regexp_extract(a, ':(\d{1,2}):', 1) AS BIGINT) * 60
               + CAST(regexp_extract(a, ':(\d{1,2})$', 1) AS BIGINT) END AS arrival_secs,
       CASE WHEN regexp_full_match(d, '(\d+):(\d{1,2}):(\d{1,2})')
            THEN CAST(regexp_extract(d, '^(\d+):', 1) AS BIGINT) * 3600
               + CAST(regexp_extract(d, ':(\d{1,2}):', 1) AS BIGINT) * 60
               + CAST(regexp_extract(d, ':(\d{1,2})$', 1) AS BIGINT) END AS departure_secs,
       timepoint
FROM r
