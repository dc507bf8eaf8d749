-- Guids matched to two or more catalog ids.
SELECT lower(trim(line_item_guid, ' ')) AS guid_key, CAST(count(*) AS BIGINT) AS rows,
       list_sort(list_distinct(list(global_product_catalog_id))) AS catalog_ids,
       list_sort(list_distinct(list(source_system))) AS sources
FROM product_match_line_items GROUP BY ALL
HAVING count(DISTINCT global_product_catalog_id) >= 2
