-- Zero-filled daily incoming human-review events over the span of creation dates.
WITH inc AS (SELECT DISTINCT event_id, CAST(created_at AS DATE) AS day FROM review_events
  WHERE created_at IS NOT NULL AND (bucket_placement_method = 'Manual' OR bucket_name = 'Review')),
b AS (SELECT min(CAST(created_at AS DATE)) AS s, max(CAST(created_at AS DATE)) AS e FROM review_events WHERE created_at IS NOT NULL),
cal AS (SELECT CAST(x AS DATE) AS day FROM b, range(b.s, b.e + INTERVAL 1 DAY, INTERVAL 1 DAY) AS r(x) WHERE b.s IS NOT NULL),
c AS (SELECT day, count(*) AS n FROM inc GROUP BY day)
SELECT cal.day, CAST(coalesce(c.n, 0) AS BIGINT) AS incoming, CAST(isodow(cal.day) AS INTEGER) AS iso_dow
FROM cal LEFT JOIN c ON cal.day = c.day
