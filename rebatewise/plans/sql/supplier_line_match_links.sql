-- Current supplier line items joined to product matches on guid, ignoring case and outer spaces.
WITH items AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT supplier_line_item_id, external_line_item_guid, external_line_item_id, tenant_id, synced_at,
           row_number() OVER (
             PARTITION BY supplier_line_item_id
             ORDER BY synced_at DESC NULLS LAST, external_line_item_guid NULLS LAST,
                      external_line_item_id NULLS LAST, tenant_id NULLS LAST) AS rn
    FROM rebate_supplier_line_items)
  WHERE rn = 1)
SELECT i.supplier_line_item_id, i.external_line_item_guid, m.global_product_catalog_id, m.source_system,
       m.product_match_confidence_score
FROM items i LEFT JOIN product_match_line_items m
  ON lower(trim(m.line_item_guid, ' ')) = lower(trim(i.external_line_item_guid, ' '))
