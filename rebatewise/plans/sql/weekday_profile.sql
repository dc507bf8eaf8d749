-- Mean daily incoming events per ISO weekday over 2025-09-01..2025-11-30.
WITH inc AS (SELECT DISTINCT event_id, CAST(created_at AS DATE) AS day FROM review_events
  WHERE created_at IS NOT NULL AND (bucket_placement_method = 'Manual' OR bucket_name = 'Review')),
cal AS (SELECT CAST(x AS DATE) AS day FROM range(DATE '2025-09-01', DATE '2025-12-01', INTERVAL 1 DAY) AS r(x)),
c AS (SELECT day, count(*) AS n FROM inc GROUP BY day),
d AS (SELECT cal.day, coalesce(c.n, 0) AS n FROM cal LEFT JOIN c ON cal.day = c.day)
SELECT CAST(isodow(day) AS INTEGER) AS iso_dow,
       ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][isodow(day)] AS weekday,
       CAST(count(*) AS BIGINT) AS days, avg(n) AS mean_incoming
FROM d GROUP BY ALL
