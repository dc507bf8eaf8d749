-- Rebate-eligible receipt lines with the first step that their rebate has not passed.
WITH attempts AS (
  SELECT document_id, parsed_document.origin_entity_id AS guid, parsed_document.global_product_catalog_id AS product,
         unnest(match_attempts) AS a
  FROM product_match_events),
confident AS (
  SELECT guid, product FROM (
    SELECT * FROM attempts QUALIFY row_number() OVER (PARTITION BY document_id
      ORDER BY a.match_date DESC NULLS LAST, a.match_type NULLS LAST, a.top_confidence_score NULLS LAST) = 1)
  WHERE a.match_type = 'Automatic' AND a.top_confidence_score = 100),
active AS (
  SELECT global_product_catalog_id AS product
  FROM (SELECT global_product_catalog_id, unnest(terms) AS t FROM rebate_products) WHERE t.term_status = 'Active'),
items AS (
  SELECT supplier_line_item_id, lower(trim(external_line_item_guid, ' ')) AS guid FROM rebate_supplier_line_items
  QUALIFY row_number() OVER (PARTITION BY supplier_line_item_id ORDER BY synced_at DESC NULLS LAST,
    external_line_item_guid NULLS LAST, external_line_item_id NULLS LAST, tenant_id NULLS LAST) = 1),
current AS (
  SELECT * FROM rebates
  QUALIFY row_number() OVER (PARTITION BY rebate_id ORDER BY synced_at DESC, status_enum NULLS LAST, supplier_id NULLS LAST,
    tenant_id NULLS LAST, submission_date NULLS LAST, created_on NULLS LAST, rebate_amount NULLS LAST, currency NULLS LAST,
    supplier_line_item_ids NULLS LAST) = 1),
links AS (
  SELECT DISTINCT guid, rebate_id, status_enum
  FROM (SELECT rebate_id, status_enum, unnest(supplier_line_item_ids) AS supplier_line_item_id FROM current)
  JOIN items USING (supplier_line_item_id)),
lines AS (
  SELECT line_item_guid,
         coalesce(bool_or((regexp_full_match(trim(quantity, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                           AND TRY_CAST(trim(quantity, ' ') AS DOUBLE) = 0)
                       OR (regexp_full_match(trim(unit_cost, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                           AND TRY_CAST(trim(unit_cost, ' ') AS DOUBLE) = 0)), false) AS capture_gap
  FROM purchase_line_items
  WHERE line_item_guid IN (SELECT guid FROM confident WHERE product IN (SELECT product FROM active WHERE product IS NOT NULL) AND guid IS NOT NULL)
  GROUP BY line_item_guid),
counted AS (
  SELECT line_item_guid, capture_gap,
         (SELECT count(*) FROM items WHERE guid = lower(trim(line_item_guid, ' '))) AS supplier_lines,
         (SELECT count(*) FROM links WHERE guid = lower(trim(line_item_guid, ' '))) AS rebates,
         (SELECT count(*) FROM links WHERE guid = lower(trim(line_item_guid, ' ')) AND status_enum = 10) AS paid
  FROM lines)
SELECT line_item_guid, capture_gap, supplier_lines, rebates,
       CASE WHEN paid > 0 THEN 'paid' WHEN rebates > 0 THEN 'claimed' WHEN capture_gap THEN 'capture gap'
            WHEN supplier_lines = 0 THEN 'not at supplier' ELSE 'not claimed' END AS stage
FROM counted
