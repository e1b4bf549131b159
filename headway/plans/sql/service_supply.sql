WITH spans AS (
  SELECT rtrim(replace(replace(b64_url, '+', '-'), '/', '_'), '=') AS feed, dt, trip_id,
         min(least(arrival_secs, departure_secs)) AS s, max(greatest(arrival_secs, departure_secs)) AS e
  FROM {stage_stop_times} st GROUP BY ALL
), chosen AS (
  SELECT DISTINCT ON (b64_url, service_date, trip_id) b64_url, service_date, trip_id, valid_from, shape_id
  FROM {scheduled_trips} tr WHERE has_service
  ORDER BY b64_url, service_date, trip_id, valid_from, shape_id NULLS FIRST
), timed AS (
  SELECT c.b64_url, c.service_date, c.trip_id, s, e, length_m
  FROM chosen c
  LEFT JOIN spans ON feed = rtrim(replace(replace(c.b64_url, '+', '-'), '/', '_'), '=')
    AND spans.dt = CAST(c.valid_from AS DATE) AND spans.trip_id = c.trip_id
  LEFT JOIN {dim_shapes} sh ON sh.b64_url = c.b64_url AND sh.valid_from = c.valid_from AND sh.shape_id = c.shape_id
), starts AS (
  SELECT DISTINCT b64_url, service_date, s AS moment FROM timed WHERE s < e
), busy AS (
  SELECT b64_url, service_date, moment, count(*) AS n
  FROM starts JOIN timed t USING (b64_url, service_date)
  WHERE t.s <= moment AND moment < t.e GROUP BY ALL
), peak AS (
  SELECT DISTINCT ON (b64_url, service_date) * FROM busy ORDER BY b64_url, service_date, n DESC, moment
)
SELECT b64_url, service_date, count(*) AS trips, coalesce(sum(e - s), 0) / 3600.0 AS service_hours,
       coalesce(sum(length_m), 0) / 1000 AS service_km, coalesce(any_value(n), 0) AS peak_vehicles,
       CAST(service_date AS TIMESTAMP) + to_seconds(any_value(moment)) AS peak_time
FROM timed LEFT JOIN peak USING (b64_url, service_date)
GROUP BY b64_url, service_date
