-- Lines, customers, units and spend per product and month, from the latest upload of each line.
WITH latest AS (
  SELECT * FROM (SELECT * FROM purchase_line_items UNION ALL BY NAME SELECT * FROM purchase_line_reuploads)
  QUALIFY row_number() OVER (PARTITION BY line_item_guid ORDER BY uploaded_at DESC NULLS LAST, purchased_at NULLS LAST,
    customer_id NULLS LAST, quantity NULLS LAST, unit_cost NULLS LAST) = 1),
best AS (
  SELECT lower(trim(line_item_guid, ' ')) AS guid, global_product_catalog_id FROM product_match_line_items
  WHERE global_product_catalog_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(trim(line_item_guid, ' '))
    ORDER BY product_match_confidence_score DESC NULLS LAST, global_product_catalog_id) = 1),
lines AS (
  SELECT b.global_product_catalog_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month, customer_id,
         CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(quantity, ' ') AS DOUBLE) END AS q,
         CASE WHEN regexp_full_match(trim(unit_cost, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(unit_cost, ' ') AS DOUBLE) END AS c
  FROM latest l LEFT JOIN best b ON b.guid = lower(trim(l.line_item_guid, ' ')))
SELECT global_product_catalog_id, month, any_value(manufacturer_product_name) AS product_name, count(*) AS lines,
       count(DISTINCT customer_id) AS customers, round(coalesce(sum(q), 0), 4) AS units,
       round(coalesce(sum(q * c), 0), 4) AS spend, count_if(q IS NULL OR c IS NULL) AS unread_lines
FROM lines LEFT JOIN product_catalog ON product_uuid = global_product_catalog_id
GROUP BY global_product_catalog_id, month
