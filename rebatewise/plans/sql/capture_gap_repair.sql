-- Lines whose latest upload holds a zero quantity or cost, with the latest value above zero or the product's median cost.
WITH uploads AS (
  SELECT line_item_guid,
         CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(quantity, ' ') AS DOUBLE) END AS q,
         CASE WHEN regexp_full_match(trim(unit_cost, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(unit_cost, ' ') AS DOUBLE) END AS c,
         row_number() OVER (PARTITION BY line_item_guid ORDER BY uploaded_at DESC NULLS LAST, purchased_at NULLS LAST,
           customer_id NULLS LAST, quantity NULLS LAST, unit_cost NULLS LAST) AS age
  FROM (SELECT * FROM purchase_line_items UNION ALL BY NAME SELECT * FROM purchase_line_reuploads)),
best AS (
  SELECT lower(trim(line_item_guid, ' ')) AS guid, global_product_catalog_id AS product FROM product_match_line_items
  WHERE global_product_catalog_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(trim(line_item_guid, ' '))
    ORDER BY product_match_confidence_score DESC NULLS LAST, global_product_catalog_id) = 1),
lines AS (
  SELECT u.*, product FROM uploads u LEFT JOIN best ON guid = lower(trim(line_item_guid, ' ')) WHERE age = 1),
own AS (
  SELECT line_item_guid, arg_min(q, age) FILTER (q > 0) AS own_q, arg_min(c, age) FILTER (c > 0) AS own_c
  FROM uploads GROUP BY line_item_guid),
usual AS (
  SELECT product, median(c) AS usual_c FROM lines WHERE product IS NOT NULL AND c > 0 GROUP BY product)
SELECT line_item_guid, CASE WHEN q = 0 THEN own_q END AS suggested_quantity,
       CASE WHEN c = 0 THEN coalesce(own_c, usual_c) END AS suggested_unit_cost,
       CASE WHEN c = 0 AND own_c IS NOT NULL THEN 'upload' WHEN c = 0 AND usual_c IS NOT NULL THEN 'product' END AS cost_source
FROM lines JOIN own USING (line_item_guid) LEFT JOIN usual USING (product)
WHERE q = 0 OR c = 0
