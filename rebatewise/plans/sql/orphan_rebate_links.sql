-- Current rebates with no links, or links to supplier line items never synced.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY rebate_id
      ORDER BY synced_at DESC NULLS LAST, status_enum NULLS LAST, supplier_id NULLS LAST, tenant_id NULLS LAST,
               submission_date NULLS LAST, created_on NULLS LAST, rebate_amount NULLS LAST, currency NULLS LAST,
               supplier_line_item_ids NULLS LAST) AS rn
    FROM rebates)
  WHERE rn = 1),
ids AS (SELECT DISTINCT supplier_line_item_id FROM rebate_supplier_line_items),
c AS (
  SELECT rebate_id, supplier_id,
         CAST(coalesce(len(supplier_line_item_ids), 0) AS INTEGER) AS links,
         CAST((SELECT count(*) FROM unnest(coalesce(supplier_line_item_ids, [])) AS u(e)
               WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.supplier_line_item_id = u.e)) AS INTEGER) AS unknown_links
  FROM cur)
SELECT * FROM c WHERE links = 0 OR unknown_links > 0
