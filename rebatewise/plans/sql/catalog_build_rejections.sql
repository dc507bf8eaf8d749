-- The first step of the catalog build that each scraped product does not pass.
WITH scraped AS (
  SELECT DISTINCT *, lower(brand) AS brand_key, coalesce(list_contains([c.status FOR c IN fetch_checks], 'Success'), false) AS fetched,
         coalesce(trim(model, ' ') <> '', false) AS has_model FROM website_products_scrape),
vendor AS (
  SELECT *, lower(brand_name) AS v_brand, coalesce(trim(upc, ' ') <> '' AND trim(store_sku, ' ') <> '', false) AS complete
  FROM vendor_products),
linked AS (
  SELECT s.product_id, v.vendor_product_id, brand_key, regexp_replace(v.upc, '[^0-9]', '', 'g') AS upc_key,
         regexp_replace(lower(s.model), '[^a-z0-9]', '', 'g') AS model_key,
         regexp_replace(lower(s.store_sku), '[^a-z0-9]', '', 'g') AS sku_key,
         regexp_replace(s.gtin, '[^0-9]', '', 'g') AS gtin_key,
         (coalesce(s.description, '') <> '')::INT + (coalesce(v.image_urls, '') <> '')::INT
           + (coalesce(v.product_url, '') <> '')::INT + (coalesce(v.title, '') <> '')::INT AS score,
         length(coalesce(s.description, '')) AS size
  FROM scraped s JOIN vendor v ON v.external_product_id = CAST(s.product_id AS VARCHAR) AND v_brand = brand_key
  WHERE fetched AND has_model AND complete),
best AS (
  SELECT * FROM linked
  QUALIFY (coalesce(upc_key, '') = '' OR row_number() OVER (PARTITION BY brand_key, upc_key ORDER BY score DESC, size DESC, vendor_product_id, product_id) = 1)
    AND (coalesce(model_key, '') = '' OR row_number() OVER (PARTITION BY brand_key, model_key ORDER BY score DESC, size DESC, vendor_product_id, product_id) = 1)
    AND (coalesce(sku_key, '') = '' OR row_number() OVER (PARTITION BY brand_key, sku_key ORDER BY score DESC, size DESC, vendor_product_id, product_id) = 1)
    AND (coalesce(gtin_key, '') = '' OR row_number() OVER (PARTITION BY brand_key, gtin_key ORDER BY score DESC, size DESC, vendor_product_id, product_id) = 1)),
known AS (SELECT DISTINCT regexp_replace(upc, '[^0-9]', '', 'g') AS upc_key FROM product_catalog WHERE upc IS NOT NULL),
offers AS (
  SELECT s.product_id, count(*) AS n, count(*) FILTER (v_brand = brand_key) AS own,
         count(*) FILTER (v_brand = brand_key AND complete) AS usable
  FROM scraped s JOIN vendor v ON v.external_product_id = CAST(s.product_id AS VARCHAR) GROUP BY s.product_id)
SELECT product_id, brand_key,
       CASE WHEN brand_key IS NULL THEN 'no brand' WHEN NOT fetched THEN 'not fetched' WHEN NOT has_model THEN 'no model'
            WHEN n IS NULL THEN 'not in vendor feed' WHEN own = 0 THEN 'other vendor brand' WHEN usable = 0 THEN 'vendor incomplete'
            WHEN product_id NOT IN (SELECT product_id FROM best) THEN 'duplicate'
            WHEN product_id NOT IN (SELECT product_id FROM best WHERE upc_key = '' OR upc_key NOT IN (SELECT upc_key FROM known))
              THEN 'already in catalog'
            ELSE 'ready' END AS outcome
FROM scraped LEFT JOIN offers USING (product_id)
