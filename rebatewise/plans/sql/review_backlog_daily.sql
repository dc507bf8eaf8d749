-- Incoming events that arrived, were finished and still waited per day, by comparing every event with every day.
WITH incoming AS (
  SELECT CAST(created_at AS DATE) AS arrival,
         list_min([CAST(a.reviewed_at AS DATE) FOR a IN review_attempts IF a.match_type <> 'Automatic']) AS review
  FROM (SELECT DISTINCT * FROM review_events)
  WHERE created_at IS NOT NULL AND (bucket_placement_method = 'Manual' OR bucket_name = 'Review')),
events AS (
  SELECT arrival, CASE WHEN review IS NOT NULL THEN greatest(arrival, review) END AS finish FROM incoming),
days AS (
  SELECT CAST(unnest(generate_series(min(arrival), greatest(max(arrival), max(finish)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM events)
SELECT day, count_if(arrival = day) AS arrived, count_if(finish = day) AS finished,
       count_if(arrival <= day AND (finish IS NULL OR finish > day)) AS waiting
FROM days CROSS JOIN events
GROUP BY day
