-- Event and document ids delivered more than once, and whether the copies are identical.
SELECT 'review' AS source, event_id AS id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (line_item_id, created_at, bucket_placement_method, bucket_name, review_attempts)) <= 1
       AND count(*) = count(*) FILTER (WHERE true) AS identical
FROM review_events GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'match', document_id, CAST(count(*) AS BIGINT),
       count(DISTINCT (received_at, parsed_document, match_attempts)) <= 1
FROM product_match_events GROUP BY document_id HAVING count(*) > 1
