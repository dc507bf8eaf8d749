-- Documents whose latest attempt is Automatic with score 100.
WITH docs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY document_id) AS k FROM product_match_events) WHERE k = 1),
att AS (SELECT document_id, parsed_document, unnest(match_attempts) AS a FROM docs),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY document_id ORDER BY a.match_date DESC NULLS LAST,
             a.match_type NULLS LAST, a.top_confidence_score NULLS LAST) AS rn FROM att) WHERE rn = 1),
conf AS (SELECT document_id, parsed_document.origin_entity_id AS guid, parsed_document.global_product_catalog_id AS cat,
                parsed_document.ocr_vendor_name AS store, a.match_date AS match_date
         FROM latest WHERE a.match_type = 'Automatic' AND a.top_confidence_score = 100)
SELECT document_id, guid AS origin_entity_id, cat AS global_product_catalog_id, match_date FROM conf
