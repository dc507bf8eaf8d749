-- Every stored rebate row per link, enriched with line item, product match, supplier, label, links and lag.
WITH items AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT supplier_line_item_id, external_line_item_guid, external_line_item_id, tenant_id, synced_at,
           row_number() OVER (
             PARTITION BY supplier_line_item_id
             ORDER BY synced_at DESC NULLS LAST, external_line_item_guid NULLS LAST,
                      external_line_item_id NULLS LAST, tenant_id NULLS LAST) AS rn
    FROM rebate_supplier_line_items)
  WHERE rn = 1),
links AS (
  SELECT r.* EXCLUDE (supplier_line_item_ids),
         unnest(CASE WHEN len(supplier_line_item_ids) > 0 THEN supplier_line_item_ids ELSE [NULL] END)
         AS supplier_line_item_id
  FROM rebates r)
SELECT l.*, i.external_line_item_guid, i.external_line_item_id,
       'https://internal-tools/line-item/' || i.external_line_item_guid AS line_item_url,
       'https://internal-portal/rebates/' || CAST(l.rebate_id AS VARCHAR) AS rebate_url,
       CASE l.status_enum WHEN 1 THEN 'Draft' WHEN 2 THEN 'Pending' WHEN 3 THEN 'Supplier Disputed'
         WHEN 5 THEN 'Platform Declined' WHEN 6 THEN 'Supplier Approved' WHEN 7 THEN 'Platform Approved'
         WHEN 8 THEN 'Auto Approved' WHEN 9 THEN 'Payment Pending' WHEN 10 THEN 'Paid'
         ELSE CAST(l.status_enum AS VARCHAR) END AS rebate_status_label,
       s.supplier_name, l.tenant_id AS rebate_tenant_id, l.synced_at AS rebate_synced_at,
       i.synced_at AS line_item_synced_at, m.global_product_catalog_id, m.source_system AS receipt_source,
       m.customer_id, m.line_item_title, m.product_match_confidence_score, m.sku, m.ocr_vendor_name,
       CAST(l.submission_date - l.created_on AS INTEGER) AS days_between_created_and_submitted
FROM links l
LEFT JOIN items i ON l.supplier_line_item_id = i.supplier_line_item_id
LEFT JOIN product_match_line_items m
  ON lower(trim(m.line_item_guid, ' ')) = lower(trim(i.external_line_item_guid, ' '))
LEFT JOIN rebate_suppliers s ON l.supplier_id = s.supplier_id
