-- OCR gaps per store name.
WITH docs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY document_id) AS k FROM product_match_events) WHERE k = 1),
att AS (SELECT document_id, parsed_document, unnest(match_attempts) AS a FROM docs),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY document_id ORDER BY a.match_date DESC NULLS LAST,
             a.match_type NULLS LAST, a.top_confidence_score NULLS LAST) AS rn FROM att) WHERE rn = 1),
conf AS (SELECT document_id, parsed_document.origin_entity_id AS guid, parsed_document.global_product_catalog_id AS cat,
                parsed_document.ocr_vendor_name AS store, a.match_date AS match_date
         FROM latest WHERE a.match_type = 'Automatic' AND a.top_confidence_score = 100), terms AS (SELECT product_id, global_product_catalog_id, t.term_id AS term_id, t.term_status AS term_status
          FROM (SELECT product_id, global_product_catalog_id, unnest(terms) AS t FROM rebate_products)),
gaps AS (
  SELECT li.line_item_guid, 'https://internal-tools/line-item/' || li.line_item_guid AS line_item_url, li.line_item_title,
         li.uploaded_at, li.purchased_at, li.customer_id, pc.manufacturer_part_number, pc.manufacturer_product_name, pc.upc,
         conf.store
  FROM conf
  JOIN purchase_line_items li ON conf.guid = li.line_item_guid
  JOIN terms t ON t.global_product_catalog_id = conf.cat AND t.term_status = 'Active'
  LEFT JOIN product_catalog pc ON pc.product_uuid = conf.cat
  WHERE coalesce(regexp_full_match(trim(quantity, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(quantity, ' ') AS DOUBLE) = 0, false) OR coalesce(regexp_full_match(trim(unit_cost, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(unit_cost, ' ') AS DOUBLE) = 0, false))
SELECT store AS ocr_vendor_name, CAST(count(*) AS BIGINT) AS gap_rows, CAST(count(DISTINCT line_item_guid) AS BIGINT) AS gap_lines,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM gaps GROUP BY store
