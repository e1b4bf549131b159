SELECT c.name, c.schedule_url
FROM feed_catalog c
WHERE c.schedule_url IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM feed_catalog s WHERE s.feed_type = 'gtfs_schedule' AND s.url = c.schedule_url)
