-- Supplier line items whose distinct synced versions disagree.
WITH rows AS (SELECT DISTINCT supplier_line_item_id, external_line_item_guid, external_line_item_id, tenant_id, synced_at
              FROM rebate_supplier_line_items),
latest AS (SELECT supplier_line_item_id, max(synced_at) AS mx FROM rows GROUP BY supplier_line_item_id)
SELECT r.supplier_line_item_id, CAST(count(*) AS BIGINT) AS versions,
       CAST(count(DISTINCT lower(trim(external_line_item_guid, ' '))) AS BIGINT) AS guids,
       CAST(count(DISTINCT tenant_id) AS BIGINT) AS tenants,
       count(*) FILTER (WHERE r.synced_at = l.mx) >= 2 AS tied_latest
FROM rows r JOIN latest l ON r.supplier_line_item_id = l.supplier_line_item_id
GROUP BY r.supplier_line_item_id HAVING count(*) >= 2
