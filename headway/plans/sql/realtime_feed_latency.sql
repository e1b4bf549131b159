WITH served AS (
    SELECT * FROM {stage_vehicle_positions} WHERE header_ts IS NOT NULL
),
messages AS (
    SELECT b64_url, header_ts, epoch(header_ts - lag(header_ts) OVER (PARTITION BY b64_url ORDER BY header_ts)) AS silence
    FROM (SELECT DISTINCT b64_url, header_ts FROM served)
),
reports AS (
    SELECT b64_url, min(header_ts) AS header_ts, epoch(min(header_ts) - vehicle_ts)::BIGINT AS age
    FROM served
    WHERE vehicle_id IS NOT NULL AND vehicle_ts IS NOT NULL
    GROUP BY b64_url, vehicle_id, vehicle_ts
),
ages AS (
    SELECT b64_url, date_trunc('hour', header_ts) AS hour, count(*) AS new_reports,
           quantile_disc(age, 0.5) AS median_age_s, quantile_disc(age, 0.95) AS p95_age_s
    FROM reports GROUP BY ALL
),
hours AS (
    SELECT b64_url, date_trunc('hour', header_ts) AS hour, count(*) AS messages, max(silence)::BIGINT AS longest_silence_s
    FROM messages GROUP BY ALL
)
SELECT h.b64_url, h.hour, messages, coalesce(new_reports, 0) AS new_reports, median_age_s, p95_age_s, longest_silence_s
FROM hours h LEFT JOIN ages a ON h.b64_url IS NOT DISTINCT FROM a.b64_url AND h.hour = a.hour
