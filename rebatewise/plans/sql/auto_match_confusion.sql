-- Products that automatic matching chose against those that people settled on, one count per line item.
WITH attempts AS (
  SELECT * FROM (SELECT line_item_id, unnest(review_attempts, recursive := true) FROM (SELECT DISTINCT * FROM review_events))
  WHERE reviewed_at IS NOT NULL AND match_type IS NOT NULL),
verdicts AS (
  SELECT line_item_id, reviewed_at, matched_product_id FROM attempts WHERE match_type <> 'Automatic'
  QUALIFY row_number() OVER (PARTITION BY line_item_id ORDER BY reviewed_at DESC, matched_product_id NULLS LAST) = 1),
settled AS (
  SELECT a.matched_product_id AS auto_product_id, v.matched_product_id AS final_product_id
  FROM attempts a JOIN verdicts v ON a.line_item_id = v.line_item_id AND a.reviewed_at < v.reviewed_at
  WHERE a.match_type = 'Automatic' AND a.matched_product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.line_item_id ORDER BY a.reviewed_at DESC, a.matched_product_id) = 1)
SELECT auto_product_id, final_product_id, count(*) AS line_items,
       CAST(sum(count(*)) OVER (PARTITION BY auto_product_id) AS BIGINT) AS auto_line_items,
       count(*) / sum(count(*)) OVER (PARTITION BY auto_product_id) AS share
FROM settled GROUP BY auto_product_id, final_product_id
