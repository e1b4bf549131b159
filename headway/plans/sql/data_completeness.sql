SELECT bucket, feed_type, feed_url, hours_covered, gap_count,
  round(hours_covered / nullif(hours_covered + gap_count, 0) * 100, 2) AS completeness_pct,
  CASE WHEN gap_count = 0 THEN 'complete'
       WHEN gap_count < hours_covered * 0.1 THEN 'minor_gaps'
       WHEN gap_count < hours_covered * 0.5 THEN 'moderate_gaps'
       ELSE 'major_gaps' END AS category
FROM {bucket_coverage} c
