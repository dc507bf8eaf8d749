-- Days and weekdays of each month with review activity.
WITH flat AS (SELECT unnest(review_attempts, recursive := true) FROM review_events),
months AS (SELECT DISTINCT CAST(date_trunc('month', reviewed_at) AS DATE) AS month FROM flat WHERE reviewed_at IS NOT NULL)
SELECT m.month, CAST(day(last_day(m.month)) AS INTEGER) AS days, CAST((SELECT count(*) FROM range(CAST(date_trunc('month', m.month) AS DATE), CAST(last_day(m.month) AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY) AS r(x) WHERE isodow(x) <= 5) AS INTEGER) AS business_days FROM months m
