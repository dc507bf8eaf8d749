-- Distinct usable review events with their date and attempt count.
SELECT event_id, line_item_id, created_at, bucket_placement_method, bucket_name, review_attempts,
       CAST(created_at AS DATE) AS event_date, CAST(coalesce(len(review_attempts), 0) AS INTEGER) AS attempt_count
FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS k FROM review_events
      WHERE line_item_id IS NOT NULL AND created_at IS NOT NULL)
WHERE k = 1
