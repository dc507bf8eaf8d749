-- Current version of every supplier line item.
WITH items AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT supplier_line_item_id, external_line_item_guid, external_line_item_id, tenant_id, synced_at,
           row_number() OVER (
             PARTITION BY supplier_line_item_id
             ORDER BY synced_at DESC NULLS LAST, external_line_item_guid NULLS LAST,
                      external_line_item_id NULLS LAST, tenant_id NULLS LAST) AS rn
    FROM rebate_supplier_line_items)
  WHERE rn = 1)
SELECT * FROM items
