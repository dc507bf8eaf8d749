-- Portal and review-tool links of every current rebate and its line items.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY rebate_id
      ORDER BY synced_at DESC NULLS LAST, status_enum NULLS LAST, supplier_id NULLS LAST, tenant_id NULLS LAST,
               submission_date NULLS LAST, created_on NULLS LAST, rebate_amount NULLS LAST, currency NULLS LAST,
               supplier_line_item_ids NULLS LAST) AS rn
    FROM rebates)
  WHERE rn = 1), items AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT supplier_line_item_id, external_line_item_guid, external_line_item_id, tenant_id, synced_at,
           row_number() OVER (
             PARTITION BY supplier_line_item_id
             ORDER BY synced_at DESC NULLS LAST, external_line_item_guid NULLS LAST,
                      external_line_item_id NULLS LAST, tenant_id NULLS LAST) AS rn
    FROM rebate_supplier_line_items)
  WHERE rn = 1),
links AS (
  SELECT rebate_id, unnest(CASE WHEN len(supplier_line_item_ids) > 0 THEN supplier_line_item_ids ELSE [NULL] END)
         AS supplier_line_item_id
  FROM cur)
SELECT l.rebate_id, l.supplier_line_item_id,
       'https://internal-portal/rebates/' || CAST(l.rebate_id AS VARCHAR) AS rebate_url,
       'https://internal-tools/line-item/' || i.external_line_item_guid AS line_item_url
FROM links l LEFT JOIN items i ON l.supplier_line_item_id = i.supplier_line_item_id
