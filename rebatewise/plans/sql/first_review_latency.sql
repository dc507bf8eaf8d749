-- Seconds from event creation to first review.
WITH ev AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM review_events) WHERE rn = 1),
t AS (SELECT event_id, created_at, list_min([a.reviewed_at FOR a IN review_attempts]) AS first_reviewed_at FROM ev)
SELECT event_id, CAST(created_at AS DATE) AS created_day, first_reviewed_at,
       CAST(trunc(CAST(epoch_us(first_reviewed_at) - epoch_us(created_at) AS DOUBLE) / 1000000) AS BIGINT) AS latency_seconds
FROM t WHERE created_at IS NOT NULL AND first_reviewed_at IS NOT NULL
