-- Missed matches of reviewer 100103, newest correction first.
WITH ev AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM review_events) WHERE rn = 1), flat AS (
  SELECT event_id, line_item_id, created_at, CAST(i AS INTEGER) AS attempt_index,
         review_attempts[i].reviewer_id AS reviewer_id, review_attempts[i].reviewed_at AS reviewed_at,
         review_attempts[i].matched_product_id AS matched_product_id, review_attempts[i].match_type AS match_type
  FROM ev, range(1, coalesce(len(review_attempts), 0) + 1) AS r(i)), kept AS (
  SELECT *, row_number() OVER (
    PARTITION BY line_item_id
    ORDER BY reviewed_at ASC NULLS FIRST, reviewer_id NULLS LAST, matched_product_id NULLS LAST,
             match_type NULLS LAST, event_id NULLS LAST, attempt_index) AS seq
  FROM flat WHERE match_type IS NOT NULL AND match_type <> 'Automatic'), corr AS (
  SELECT l.line_item_id, f.reviewer_id AS original_reviewer_id, l.reviewer_id AS correcting_reviewer_id,
         f.reviewed_at AS original_reviewed_at, l.reviewed_at AS corrected_at,
         l.matched_product_id AS corrected_product_id
  FROM kept f JOIN kept l ON f.line_item_id = l.line_item_id
  WHERE f.seq = 1 AND l.seq > 1 AND f.matched_product_id IS NULL AND l.matched_product_id IS NOT NULL
    AND f.reviewer_id IS NOT NULL AND l.reviewer_id IS NOT NULL AND f.reviewer_id <> l.reviewer_id)
SELECT * FROM corr WHERE original_reviewer_id = 100103 ORDER BY corrected_at DESC
