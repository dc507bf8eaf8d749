-- Vendor rows linking to no scraped product, with the reason.
WITH ids AS (SELECT DISTINCT CAST(product_id AS VARCHAR) AS pid FROM website_products_scrape)
SELECT vendor_product_id, external_product_id,
  CASE WHEN external_product_id IS NULL THEN 'missing id'
       WHEN regexp_replace(trim(external_product_id, ' '), '^0+', '') IN (SELECT pid FROM ids) THEN 'format'
       ELSE 'unknown id' END AS reason
FROM vendor_products WHERE external_product_id IS NULL OR external_product_id NOT IN (SELECT pid FROM ids)
