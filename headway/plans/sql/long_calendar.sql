WITH c AS (
  SELECT regexp_replace(file_name, '\.jsonl\.gz$', '') AS b64_url, dt,
         json_extract_string(record, '$.service_id') AS service_id,
         try_strptime(json_extract_string(record, '$.start_date'), '%Y%m%d')::DATE AS start_date,
         try_strptime(json_extract_string(record, '$.end_date'), '%Y%m%d')::DATE AS end_date,
         record
  FROM gtfs_calendar
), days(day_name, day_num) AS (
  VALUES ('sunday', 1), ('monday', 2), ('tuesday', 3), ('wednesday', 4), ('thursday', 5), ('friday', 6), ('saturday', 7)
)
SELECT b64_url, dt, service_id, day_name, day_num,
       CASE trim(json_extract_string(record, '$.' || day_name)) WHEN '1' THEN true WHEN '0' THEN false END AS service_ind,
       start_date, end_date
FROM c CROSS JOIN days
WHERE json_extract_string(record, '$.' || day_name) IS NOT NULL
