-- UPCs offered for catalog products without one by vendor products of the same model.
WITH catalog AS (
  SELECT *, ltrim(regexp_replace(coalesce(upc, ''), '[^0-9]', '', 'g'), '0') AS upc_digits FROM product_catalog),
names AS (
  SELECT product_uuid, regexp_replace(lower(trim(unnest([manufacturer_part_number, manufacturer_sku, manufacturer_model_number]), ' ')),
                                      '[^a-z0-9]', '', 'g') AS key
  FROM catalog WHERE upc_digits = ''),
offers AS (
  SELECT regexp_replace(lower(trim(s.model, ' ')), '[^a-z0-9]', '', 'g') AS key, v.vendor_product_id,
         ltrim(regexp_replace(v.upc, '[^0-9]', '', 'g'), '0') AS digits
  FROM website_products_scrape s JOIN vendor_products v ON v.external_product_id = CAST(s.product_id AS VARCHAR)),
found AS (
  SELECT product_uuid, count(DISTINCT digits) AS candidate_upcs, min(digits) AS digits, min(vendor_product_id) AS vendor
  FROM names JOIN offers USING (key) WHERE key <> '' AND digits <> '' GROUP BY product_uuid)
SELECT product_uuid, candidate_upcs, CASE WHEN candidate_upcs = 1 THEN digits END AS upc_key,
       CASE WHEN candidate_upcs = 1 THEN vendor END AS vendor_product_id,
       CASE WHEN candidate_upcs = 1 THEN digits IN (SELECT upc_digits FROM catalog) END AS already_in_catalog
FROM found
