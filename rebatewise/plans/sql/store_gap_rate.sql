-- Per store: eligible auto-matched lines, lines with a zero quantity or cost, and the share.
WITH docs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY document_id) AS k FROM product_match_events) WHERE k = 1),
att AS (SELECT document_id, parsed_document, unnest(match_attempts) AS a FROM docs),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY document_id ORDER BY a.match_date DESC NULLS LAST,
             a.match_type NULLS LAST, a.top_confidence_score NULLS LAST) AS rn FROM att) WHERE rn = 1),
conf AS (SELECT document_id, parsed_document.origin_entity_id AS guid, parsed_document.global_product_catalog_id AS cat,
                parsed_document.ocr_vendor_name AS store, a.match_date AS match_date
         FROM latest WHERE a.match_type = 'Automatic' AND a.top_confidence_score = 100), active AS (SELECT DISTINCT global_product_catalog_id AS cat
           FROM (SELECT global_product_catalog_id, unnest(terms) AS t FROM rebate_products) WHERE t.term_status = 'Active'),
e AS (SELECT conf.store, li.line_item_guid, (coalesce(regexp_full_match(trim(quantity, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(quantity, ' ') AS DOUBLE) = 0, false) OR coalesce(regexp_full_match(trim(unit_cost, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(unit_cost, ' ') AS DOUBLE) = 0, false)) AS z
      FROM conf JOIN purchase_line_items li ON conf.guid = li.line_item_guid
      WHERE conf.cat IN (SELECT cat FROM active))
SELECT store AS ocr_vendor_name, CAST(count(DISTINCT line_item_guid) AS BIGINT) AS eligible_lines,
       CAST(count(DISTINCT line_item_guid) FILTER (WHERE z) AS BIGINT) AS gap_lines,
       count(DISTINCT line_item_guid) FILTER (WHERE z) / count(DISTINCT line_item_guid) AS gap_rate
FROM e GROUP BY store
