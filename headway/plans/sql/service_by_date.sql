WITH v AS (
  SELECT *, rtrim(replace(replace(b64_url, '+', '-'), '/', '_'), '=') AS k FROM {schedule_feed_versions} sv
), fd AS (
  SELECT v.b64_url, v.valid_from, v.k, CAST(v.valid_from AS DATE) AS snap, CAST(g.d AS DATE) AS service_date
  FROM v, generate_series(TIMESTAMP '2023-07-01', TIMESTAMP '2025-12-30', INTERVAL 1 DAY) g(d)
  WHERE g.d >= v.valid_from AND g.d < v.valid_to
), cal AS (
  SELECT *, rtrim(replace(replace(b64_url, '+', '-'), '/', '_'), '=') AS ck FROM {long_calendar} lc
), cd AS (
  SELECT rtrim(replace(replace(regexp_replace(file_name, '\.jsonl\.gz$', ''), '+', '-'), '/', '_'), '=') AS ek, dt,
         json_extract_string(record, '$.service_id') AS service_id,
         try_strptime(json_extract_string(record, '$.date'), '%Y%m%d')::DATE AS date,
         TRY_CAST(trim(json_extract_string(record, '$.exception_type')) AS INTEGER) AS exception_type
  FROM gtfs_calendar_dates
)
SELECT DISTINCT fd.service_date, fd.b64_url, fd.valid_from,
  coalesce(cal.service_id, cd.service_id) AS service_id,
  cal.service_ind,
  cd.exception_type,
  coalesce(CASE cd.exception_type WHEN 1 THEN true WHEN 2 THEN false END, cal.service_ind) AS has_service
FROM fd
LEFT JOIN cal ON cal.ck = fd.k AND cal.dt = fd.snap AND cal.day_num = dayofweek(fd.service_date) + 1
  AND fd.service_date BETWEEN cal.start_date AND cal.end_date
LEFT JOIN cd ON cd.ek = fd.k AND cd.dt = fd.snap AND cd.date = fd.service_date
  AND (cd.service_id = cal.service_id OR cal.service_id IS NULL)
WHERE cal.ck IS NOT NULL OR cd.ek IS NOT NULL
