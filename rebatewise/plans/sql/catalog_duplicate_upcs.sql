-- Catalog products sharing a UPC key.
WITH k AS (SELECT product_uuid, upc, regexp_replace(coalesce(trim(upc, ' '), ''), '[^0-9]', '', 'g') AS upc_key FROM product_catalog)
SELECT upc_key, CAST(count(DISTINCT product_uuid) AS BIGINT) AS products,
       list_sort(list_distinct(list(product_uuid))) AS product_uuids, list_sort(list_distinct(list(upc))) AS raw_upcs
FROM k WHERE upc_key <> '' GROUP BY upc_key HAVING count(DISTINCT product_uuid) >= 2
