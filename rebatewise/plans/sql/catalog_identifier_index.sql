-- Distinct identifier keys of the catalog by kind.
WITH cm AS (
  SELECT product_uuid, 'part_number' AS field, 1 AS priority, regexp_replace(lower(trim(manufacturer_part_number, ' ')), '[^a-z0-9]', '', 'g') AS key FROM product_catalog
  UNION ALL SELECT product_uuid, 'sku', 2, regexp_replace(lower(trim(manufacturer_sku, ' ')), '[^a-z0-9]', '', 'g') FROM product_catalog
  UNION ALL SELECT product_uuid, 'model_number', 3, regexp_replace(lower(trim(manufacturer_model_number, ' ')), '[^a-z0-9]', '', 'g') FROM product_catalog),
k AS (SELECT 'model' AS kind, key AS identifier_key, product_uuid FROM cm
      UNION ALL SELECT 'upc', regexp_replace(coalesce(trim(upc, ' '), ''), '[^0-9]', '', 'g'), product_uuid FROM product_catalog)
SELECT kind, identifier_key, CAST(count(DISTINCT product_uuid) AS BIGINT) AS products
FROM k WHERE identifier_key IS NOT NULL AND identifier_key <> '' GROUP BY ALL
