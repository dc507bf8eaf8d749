-- Uploads, matches, supplier syncs and rebate statuses of every receipt line, numbered by time.
WITH uploads AS (
  SELECT lower(trim(line_item_guid, ' ')) AS guid_key, uploaded_at FROM purchase_line_items
  UNION SELECT lower(trim(line_item_guid, ' ')), uploaded_at FROM purchase_line_reuploads),
items AS (
  SELECT supplier_line_item_id, lower(trim(external_line_item_guid, ' ')) AS guid_key FROM rebate_supplier_line_items
  QUALIFY row_number() OVER (PARTITION BY supplier_line_item_id ORDER BY synced_at DESC NULLS LAST,
    external_line_item_guid NULLS LAST, external_line_item_id NULLS LAST, tenant_id NULLS LAST) = 1),
current AS (
  SELECT * FROM rebates
  QUALIFY row_number() OVER (PARTITION BY rebate_id ORDER BY synced_at DESC, status_enum NULLS LAST, supplier_id NULLS LAST,
    tenant_id NULLS LAST, submission_date NULLS LAST, created_on NULLS LAST, rebate_amount NULLS LAST, currency NULLS LAST,
    supplier_line_item_ids NULLS LAST) = 1),
syncs AS (SELECT rebate_id, synced_at, min(status_enum) AS status_enum FROM rebates GROUP BY ALL),
periods AS (
  SELECT * FROM syncs WINDOW w AS (PARTITION BY rebate_id ORDER BY synced_at)
  QUALIFY row_number() OVER w = 1 OR status_enum IS DISTINCT FROM lag(status_enum) OVER w),
found AS (
  SELECT guid_key, uploaded_at AS event_at, 1 AS step, 'upload' AS event, NULL::BIGINT AS record_id, NULL::VARCHAR AS detail FROM uploads
  UNION SELECT lower(trim(parsed_document.origin_entity_id, ' ')), a.match_date, 2, 'match', document_id, a.match_type
  FROM (SELECT document_id, parsed_document, unnest(match_attempts) AS a FROM product_match_events)
  UNION SELECT lower(trim(external_line_item_guid, ' ')), synced_at, 3, 'supplier sync', supplier_line_item_id, NULL
  FROM rebate_supplier_line_items
  UNION SELECT guid_key, synced_at, 4, 'rebate status', rebate_id,
         CASE p.status_enum WHEN 1 THEN 'Draft' WHEN 2 THEN 'Pending' WHEN 3 THEN 'Supplier Disputed'
           WHEN 5 THEN 'Platform Declined' WHEN 6 THEN 'Supplier Approved' WHEN 7 THEN 'Platform Approved'
           WHEN 8 THEN 'Auto Approved' WHEN 9 THEN 'Payment Pending' WHEN 10 THEN 'Paid'
           ELSE CAST(p.status_enum AS VARCHAR) END
  FROM (SELECT rebate_id, unnest(supplier_line_item_ids) AS supplier_line_item_id FROM current)
  JOIN items USING (supplier_line_item_id) JOIN periods p USING (rebate_id))
SELECT guid_key,
       CAST(row_number() OVER (PARTITION BY guid_key ORDER BY event_at, step, record_id NULLS LAST, detail NULLS LAST) AS INT) AS seq,
       event_at, event, record_id, detail
FROM found WHERE event_at IS NOT NULL AND guid_key <> '' AND guid_key IN (SELECT guid_key FROM uploads WHERE guid_key IS NOT NULL)
