WITH daily AS (
  SELECT environment, feed_type, CAST("timestamp" AS DATE) AS d, count(*) AS files
  FROM {raw_object_manifest} r GROUP BY ALL
)
SELECT environment, feed_type, count(*) AS days,
  round(avg(files), 2) AS avg_daily_files,
  round(stddev_samp(files), 2) AS stddev_daily_files,
  round(stddev_samp(files) / nullif(avg(files), 0) * 100, 2) AS cv_pct
FROM daily GROUP BY ALL
