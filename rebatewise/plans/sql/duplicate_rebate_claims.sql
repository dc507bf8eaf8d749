-- Claims on receipt lines that two or more current rebates claim.
WITH items AS (
  SELECT supplier_line_item_id, lower(trim(external_line_item_guid, ' ')) AS guid_key FROM rebate_supplier_line_items
  QUALIFY row_number() OVER (PARTITION BY supplier_line_item_id ORDER BY synced_at DESC NULLS LAST,
    external_line_item_guid NULLS LAST, external_line_item_id NULLS LAST, tenant_id NULLS LAST) = 1),
current AS (
  SELECT * FROM rebates
  QUALIFY row_number() OVER (PARTITION BY rebate_id ORDER BY synced_at DESC, status_enum NULLS LAST, supplier_id NULLS LAST,
    tenant_id NULLS LAST, submission_date NULLS LAST, created_on NULLS LAST, rebate_amount NULLS LAST, currency NULLS LAST,
    supplier_line_item_ids NULLS LAST) = 1),
links AS (
  SELECT DISTINCT guid_key, rebate_id, supplier_id, status_enum, created_on
  FROM (SELECT *, unnest(supplier_line_item_ids) AS supplier_line_item_id FROM current WHERE status_enum IS DISTINCT FROM 5)
  JOIN items USING (supplier_line_item_id)
  WHERE guid_key <> '')
SELECT guid_key, rebate_id, supplier_id, status_enum, count(*) OVER line AS claims,
       CAST(row_number() OVER (PARTITION BY guid_key ORDER BY created_on NULLS LAST, rebate_id) AS INTEGER) AS claim_no,
       count_if(status_enum = 10) OVER line AS paid_claims
FROM links WINDOW line AS (PARTITION BY guid_key) QUALIFY claims > 1
