-- Scraped products whose model key equals a catalog text identifier.
WITH sd AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY product_id) AS k FROM website_products_scrape) WHERE k = 1), cm AS (
  SELECT product_uuid, 'part_number' AS field, 1 AS priority, regexp_replace(lower(trim(manufacturer_part_number, ' ')), '[^a-z0-9]', '', 'g') AS key FROM product_catalog
  UNION ALL SELECT product_uuid, 'sku', 2, regexp_replace(lower(trim(manufacturer_sku, ' ')), '[^a-z0-9]', '', 'g') FROM product_catalog
  UNION ALL SELECT product_uuid, 'model_number', 3, regexp_replace(lower(trim(manufacturer_model_number, ' ')), '[^a-z0-9]', '', 'g') FROM product_catalog),
s AS (SELECT product_id, model, regexp_replace(lower(trim(model, ' ')), '[^a-z0-9]', '', 'g') AS mk FROM sd)
SELECT product_id, model, product_uuid, arg_min(field, priority) AS matched_field
FROM s JOIN cm ON s.mk = cm.key WHERE s.mk <> ''
GROUP BY product_id, model, product_uuid
