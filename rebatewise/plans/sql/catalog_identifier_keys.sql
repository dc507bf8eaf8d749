-- Normalized identifier keys of catalog products.
SELECT product_uuid, regexp_replace(lower(trim(manufacturer_part_number, ' ')), '[^a-z0-9]', '', 'g') AS part_number_key, regexp_replace(lower(trim(manufacturer_sku, ' ')), '[^a-z0-9]', '', 'g') AS sku_key,
       regexp_replace(lower(trim(manufacturer_model_number, ' ')), '[^a-z0-9]', '', 'g') AS model_number_key, regexp_replace(coalesce(trim(upc, ' '), ''), '[^0-9]', '', 'g') AS upc_key
FROM product_catalog
