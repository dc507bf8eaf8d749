-- Latest review time and attempt count of every (line item, reviewer) pair.
WITH ev AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM review_events) WHERE rn = 1), flat AS (
  SELECT event_id, line_item_id, created_at, CAST(i AS INTEGER) AS attempt_index,
         review_attempts[i].reviewer_id AS reviewer_id, review_attempts[i].reviewed_at AS reviewed_at,
         review_attempts[i].matched_product_id AS matched_product_id, review_attempts[i].match_type AS match_type
  FROM ev, range(1, coalesce(len(review_attempts), 0) + 1) AS r(i))
SELECT line_item_id, reviewer_id, max(reviewed_at) AS last_reviewed_at, CAST(max(reviewed_at) AS DATE) AS last_review_day,
       CAST(count(*) AS BIGINT) AS review_count
FROM flat WHERE reviewer_id IS NOT NULL GROUP BY line_item_id, reviewer_id
