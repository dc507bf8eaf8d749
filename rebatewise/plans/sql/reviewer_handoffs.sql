-- Line items with three or more distinct reviewers, reviewers ordered by their first review (NULL last).
WITH flat AS (SELECT line_item_id, unnest(review_attempts, recursive := true) FROM review_events),
firsts AS (SELECT line_item_id, reviewer_id, min(reviewed_at) AS t FROM flat WHERE reviewer_id IS NOT NULL GROUP BY ALL)
SELECT line_item_id, CAST(count(*) AS BIGINT) AS reviewers,
       list(reviewer_id ORDER BY t ASC NULLS LAST, reviewer_id) AS reviewer_order
FROM firsts GROUP BY line_item_id HAVING count(*) >= 3
