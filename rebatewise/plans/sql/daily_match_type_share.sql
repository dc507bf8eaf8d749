-- Daily attempts by type and the automatic share.
WITH ev AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM review_events) WHERE rn = 1), flat AS (
  SELECT event_id, line_item_id, created_at, CAST(i AS INTEGER) AS attempt_index,
         review_attempts[i].reviewer_id AS reviewer_id, review_attempts[i].reviewed_at AS reviewed_at,
         review_attempts[i].matched_product_id AS matched_product_id, review_attempts[i].match_type AS match_type
  FROM ev, range(1, coalesce(len(review_attempts), 0) + 1) AS r(i)),
d AS (SELECT CAST(reviewed_at AS DATE) AS day, count(*) AS attempts,
             count(*) FILTER (WHERE match_type = 'Automatic') AS automatic,
             count(*) FILTER (WHERE lower(match_type) = 'manual') AS manual
      FROM flat WHERE reviewed_at IS NOT NULL GROUP BY ALL)
SELECT day, CAST(attempts AS BIGINT) AS attempts, CAST(automatic AS BIGINT) AS automatic, CAST(manual AS BIGINT) AS manual,
       CAST(attempts - automatic - manual AS BIGINT) AS other, automatic / attempts AS automatic_share
FROM d
