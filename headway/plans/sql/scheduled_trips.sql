WITH s AS (
  SELECT * FROM {service_by_date} x WHERE service_date IN (SELECT DISTINCT dt FROM parse_outcomes)
), t AS (
  SELECT * FROM {stage_trips} y
)
SELECT s.service_date, t.trip_id, s.b64_url, s.valid_from, s.service_id, t.route_id, t.route_short_name,
       t.direction_id, t.shape_id, s.has_service
FROM s JOIN t
  ON rtrim(replace(replace(t.b64_url, '+', '-'), '/', '_'), '=') = rtrim(replace(replace(s.b64_url, '+', '-'), '/', '_'), '=')
 AND t.dt = CAST(s.valid_from AS DATE)
 AND t.service_id = s.service_id
