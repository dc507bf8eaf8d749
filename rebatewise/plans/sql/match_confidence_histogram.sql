-- Match attempts per type and confidence band.
WITH docs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY document_id) AS k FROM product_match_events) WHERE k = 1),
att AS (SELECT unnest(match_attempts, recursive := true) FROM docs)
SELECT match_type, CAST(floor(top_confidence_score / 10) * 10 AS INTEGER) AS band, CAST(count(*) AS BIGINT) AS attempts
FROM att GROUP BY ALL
