SELECT feed_type, feed_url,
  max(CASE WHEN environment = 'prod' THEN total_files END) AS prod_total_files,
  max(CASE WHEN environment = 'test' THEN total_files END) AS test_total_files,
  max(CASE WHEN environment = 'prod' THEN hours_covered END) AS prod_hours_covered,
  max(CASE WHEN environment = 'test' THEN hours_covered END) AS test_hours_covered,
  max(CASE WHEN environment = 'prod' THEN gap_count END) AS prod_gap_count,
  max(CASE WHEN environment = 'test' THEN gap_count END) AS test_gap_count
FROM {bucket_coverage} c
WHERE bucket_type = 'raw'
GROUP BY ALL
