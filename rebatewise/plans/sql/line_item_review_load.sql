-- Events, attempts, reviewers and created range per line item.
WITH ev AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM review_events) WHERE rn = 1), flat AS (
  SELECT event_id, line_item_id, created_at, CAST(i AS INTEGER) AS attempt_index,
         review_attempts[i].reviewer_id AS reviewer_id, review_attempts[i].reviewed_at AS reviewed_at,
         review_attempts[i].matched_product_id AS matched_product_id, review_attempts[i].match_type AS match_type
  FROM ev, range(1, coalesce(len(review_attempts), 0) + 1) AS r(i)),
r AS (SELECT line_item_id, count(DISTINCT reviewer_id) AS reviewers FROM flat GROUP BY line_item_id),
e AS (SELECT line_item_id, count(*) AS events, sum(coalesce(len(review_attempts), 0)) AS attempts,
             min(created_at) AS first_created_at, max(created_at) AS last_created_at,
             coalesce(bool_or(len(list_filter(review_attempts, lambda a: a.matched_product_id IS NOT NULL)) > 0), false) AS matched
      FROM ev GROUP BY line_item_id)
SELECT e.line_item_id, CAST(events AS BIGINT) AS events, CAST(attempts AS BIGINT) AS attempts,
       CAST(coalesce(reviewers, 0) AS BIGINT) AS reviewers, first_created_at, last_created_at, matched
FROM e LEFT JOIN r ON e.line_item_id = r.line_item_id
