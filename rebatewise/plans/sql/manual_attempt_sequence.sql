-- Non-automatic attempts numbered per line item, oldest first.
WITH ev AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM review_events) WHERE rn = 1), flat AS (
  SELECT event_id, line_item_id, created_at, CAST(i AS INTEGER) AS attempt_index,
         review_attempts[i].reviewer_id AS reviewer_id, review_attempts[i].reviewed_at AS reviewed_at,
         review_attempts[i].matched_product_id AS matched_product_id, review_attempts[i].match_type AS match_type
  FROM ev, range(1, coalesce(len(review_attempts), 0) + 1) AS r(i)), kept AS (
  SELECT *, row_number() OVER (
    PARTITION BY line_item_id
    ORDER BY reviewed_at ASC NULLS FIRST, reviewer_id NULLS LAST, matched_product_id NULLS LAST,
             match_type NULLS LAST, event_id NULLS LAST, attempt_index) AS seq
  FROM flat WHERE match_type IS NOT NULL AND match_type <> 'Automatic')
SELECT line_item_id, event_id, CAST(seq AS INTEGER) AS seq, seq = 1 AS is_first, reviewer_id, reviewed_at,
       matched_product_id, match_type
FROM kept
