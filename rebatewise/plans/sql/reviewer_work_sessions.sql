-- Manual reviews of each reviewer, cut into sessions by pauses of more than 30 minutes.
WITH reviews AS (
  SELECT reviewer_id, reviewed_at, line_item_id
  FROM (SELECT line_item_id, unnest(review_attempts, recursive := true) FROM (SELECT DISTINCT * FROM review_events))
  WHERE reviewer_id IS NOT NULL AND reviewed_at IS NOT NULL AND match_type <> 'Automatic'),
marked AS (
  SELECT *, coalesce(reviewed_at - lag(reviewed_at) OVER (PARTITION BY reviewer_id ORDER BY reviewed_at) > INTERVAL 30 MINUTE,
                     true) AS starts
  FROM reviews),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY reviewer_id ORDER BY reviewed_at, starts DESC ROWS UNBOUNDED PRECEDING) AS session
  FROM marked)
SELECT reviewer_id, min(reviewed_at) AS started_at, max(reviewed_at) AS ended_at, count(*) AS reviews,
       count(DISTINCT line_item_id) AS line_items,
       (count(*) - 1) / nullif(epoch(max(reviewed_at) - min(reviewed_at)) / 3600, 0) AS reviews_per_hour
FROM numbered GROUP BY reviewer_id, session
