SELECT service_date, trip_id, b64_url, count(*) AS n
FROM {scheduled_trips} s
GROUP BY ALL
HAVING count(*) > 1
