-- Share of current rebates per tenant with a linked line item that reached a product match.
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
matched AS (SELECT DISTINCT lower(trim(line_item_guid, ' ')) AS g FROM product_match_line_items
            WHERE global_product_catalog_id IS NOT NULL),
covered_items AS (SELECT DISTINCT supplier_line_item_id FROM items
                  WHERE lower(trim(external_line_item_guid, ' ')) IN (SELECT g FROM matched)),
covered AS (SELECT DISTINCT rebate_id FROM (SELECT rebate_id, unnest(supplier_line_item_ids) AS id FROM cur)
            WHERE id IN (SELECT supplier_line_item_id FROM covered_items))
SELECT tenant_id, CAST(count(*) AS BIGINT) AS rebates,
       CAST(count(*) FILTER (WHERE rebate_id IN (SELECT rebate_id FROM covered)) AS BIGINT) AS covered,
       count(*) FILTER (WHERE rebate_id IN (SELECT rebate_id FROM covered)) / count(*) AS coverage
FROM cur GROUP BY tenant_id
