-- 30-day forecast from weekday means of the 21 days before 2025-11-15.
WITH inc AS (SELECT DISTINCT event_id, CAST(created_at AS DATE) AS day FROM review_events
  WHERE created_at IS NOT NULL AND (bucket_placement_method = 'Manual' OR bucket_name = 'Review')),
cal AS (SELECT CAST(x AS DATE) AS day FROM range(DATE '2025-10-25', DATE '2025-11-15', INTERVAL 1 DAY) AS r(x)),
c AS (SELECT day, count(*) AS n FROM inc GROUP BY day),
d AS (SELECT cal.day, coalesce(c.n, 0) AS n FROM cal LEFT JOIN c ON cal.day = c.day),
p AS (SELECT isodow(day) AS iso_dow, avg(n) AS m FROM d GROUP BY ALL),
h AS (SELECT CAST(x AS DATE) AS date FROM range(DATE '2025-11-15', DATE '2025-12-15', INTERVAL 1 DAY) AS r(x))
SELECT h.date, CAST(floor(coalesce(p.m, 0) + 0.5) AS INTEGER) AS forecast_value,
       ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][isodow(h.date)] AS weekday, CAST(isodow(h.date) AS INTEGER) AS iso_dow
FROM h LEFT JOIN p ON p.iso_dow = isodow(h.date)
ORDER BY h.date
