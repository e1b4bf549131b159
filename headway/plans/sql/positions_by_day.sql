WITH d AS (SELECT dt, count(*) AS rows FROM vehicle_positions GROUP BY dt)
SELECT dt, rows, CAST(date_trunc('month', dt) AS DATE) AS month,
       CAST(sum(rows) OVER (PARTITION BY date_trunc('month', dt)) AS BIGINT) AS month_rows
FROM d
