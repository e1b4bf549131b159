SELECT regexp_replace(file_name, '\.jsonl\.gz$', '') AS b64_url, dt, hour,
       CAST(metadata.line_number AS INTEGER) AS line_number,
       to_timestamp(TRY_CAST(json_extract_string(record, '$.header.timestamp') AS BIGINT)) AS header_ts,
       to_timestamp(TRY_CAST(json_extract_string(record, '$.entity.vehicle.timestamp') AS BIGINT)) AS vehicle_ts,
       json_extract_string(record, '$.entity.id') AS entity_id,
       json_extract_string(record, '$.entity.vehicle.trip.tripId') AS trip_id,
       json_extract_string(record, '$.entity.vehicle.trip.routeId') AS route_id,
       TRY_CAST(json_extract_string(record, '$.entity.vehicle.trip.directionId') AS INTEGER) AS direction_id,
       json_extract_string(record, '$.entity.vehicle.trip.startDate') AS start_date,
       json_extract_string(record, '$.entity.vehicle.vehicle.id') AS vehicle_id,
       TRY_CAST(json_extract_string(record, '$.entity.vehicle.position.latitude') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract_string(record, '$.entity.vehicle.position.longitude') AS DOUBLE) AS longitude,
       json_extract_string(record, '$.entity.vehicle.stopId') AS stop_id,
       TRY_CAST(json_extract_string(record, '$.entity.vehicle.currentStopSequence') AS BIGINT) AS current_stop_sequence,
       json_extract_string(record, '$.entity.vehicle.currentStatus') AS current_status
FROM vehicle_positions
