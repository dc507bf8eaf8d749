-- Admitted scrape rows of brand norvik with match keys.
WITH sd AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY product_id) AS k FROM website_products_scrape) WHERE k = 1)
SELECT product_id, brand, model, product_url, regexp_replace(lower(trim(model, ' ')), '[^a-z0-9]', '', 'g') AS model_key, regexp_replace(lower(trim(store_sku, ' ')), '[^a-z0-9]', '', 'g') AS sku_key, regexp_replace(coalesce(trim(gtin, ' '), ''), '[^0-9]', '', 'g') AS gtin_key
FROM sd
WHERE lower(brand) = 'norvik' AND model IS NOT NULL AND trim(model, ' ') <> ''
  AND coalesce(len(list_filter(fetch_checks, lambda c: c.status = 'Success')) > 0, false)
