-- The weekday forecast of every start day against what came, each start day averaging its own 21 days.
WITH incoming AS (
  SELECT CAST(created_at AS DATE) AS day, count(*) AS n
  FROM (SELECT DISTINCT event_id, created_at, bucket_placement_method, bucket_name FROM review_events)
  WHERE bucket_placement_method = 'Manual' OR bucket_name = 'Review'
  GROUP BY ALL),
days AS (
  SELECT CAST(unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
  FROM review_events),
daily AS (SELECT day, coalesce(n, 0) AS n FROM days LEFT JOIN incoming USING (day)),
starts AS (
  SELECT day AS as_of FROM daily
  WHERE day - 21 >= (SELECT min(day) FROM daily) AND day + 29 <= (SELECT max(day) FROM daily)),
means AS (
  SELECT as_of, isodow(day) AS dow, round(avg(n)) AS expected
  FROM starts JOIN daily ON day BETWEEN as_of - 21 AND as_of - 1 GROUP BY ALL),
compared AS (
  SELECT s.as_of, d.day, m.expected, d.n, abs(m.expected - d.n) AS off
  FROM starts s JOIN daily d ON d.day BETWEEN s.as_of AND s.as_of + 29 JOIN means m ON m.as_of = s.as_of AND m.dow = isodow(d.day))
SELECT as_of, CAST(sum(expected) AS BIGINT) AS forecast_total, CAST(sum(n) AS BIGINT) AS actual_total,
       avg(expected - n) AS mean_error, avg(off) AS mean_abs_error,
       min(day) FILTER (off = worst) AS worst_day
FROM (SELECT *, max(off) OVER (PARTITION BY as_of) AS worst FROM compared)
GROUP BY as_of
