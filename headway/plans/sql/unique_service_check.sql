SELECT service_id, service_date, b64_url, count(*) AS n
FROM {service_by_date} s
GROUP BY ALL
HAVING count(*) > 1
