-- Agreement of each reviewer with the others of the same line item, by comparing all pairs of them.
WITH attempts AS (
  SELECT line_item_id, unnest(review_attempts, recursive := true)
  FROM (SELECT DISTINCT * FROM review_events)),
choices AS (
  SELECT line_item_id, reviewer_id, matched_product_id FROM attempts
  WHERE reviewer_id IS NOT NULL AND match_type <> 'Automatic'
  QUALIFY row_number() OVER (
    PARTITION BY line_item_id, reviewer_id ORDER BY reviewed_at DESC NULLS LAST, matched_product_id NULLS LAST) = 1)
SELECT a.reviewer_id, count(DISTINCT a.line_item_id) AS shared_items, count(*) AS comparisons,
       count_if(a.matched_product_id IS NOT DISTINCT FROM b.matched_product_id) AS agreements,
       agreements / comparisons AS agreement_rate
FROM choices a JOIN choices b ON a.line_item_id = b.line_item_id AND a.reviewer_id <> b.reviewer_id
GROUP BY a.reviewer_id
