-- Distinct incoming human-review events per creation day (days with at least one).
SELECT CAST(created_at AS DATE) AS day, CAST(count(DISTINCT event_id) AS BIGINT) AS incoming
FROM review_events
WHERE created_at IS NOT NULL AND (bucket_placement_method = 'Manual' OR bucket_name = 'Review')
GROUP BY ALL
