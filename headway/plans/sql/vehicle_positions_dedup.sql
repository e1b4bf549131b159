SELECT DISTINCT b64_url, dt,
       CAST(timezone('America/New_York', vehicle_ts - INTERVAL 3 HOUR) AS DATE) AS service_date,
       vehicle_ts, latitude, longitude, trip_id, route_id, vehicle_id, stop_id, current_stop_sequence, current_status
FROM {stage_vehicle_positions} s
WHERE vehicle_ts IS NOT NULL
