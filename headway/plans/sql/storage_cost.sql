WITH g AS (
  SELECT
    CASE WHEN lower(bucket) LIKE '%test%' THEN 'test' WHEN lower(bucket) LIKE '%prod%' THEN 'prod' ELSE 'unknown' END
      AS environment,
    CASE WHEN lower(bucket) LIKE '%parsed%' THEN 'parsed' ELSE 'raw' END AS bucket_type,
    sum(size_bytes) / 1073741824.0 AS total_gb,
    count(DISTINCT CAST(updated AS DATE)) AS days
  FROM bucket_objects GROUP BY ALL
)
SELECT environment, bucket_type, total_gb,
  round(total_gb * 0.020, 4) AS monthly_cost,
  round(total_gb + total_gb / nullif(days, 0) * 365, 4) AS projected_gb_year
FROM g
