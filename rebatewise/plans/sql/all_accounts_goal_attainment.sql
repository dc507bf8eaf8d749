-- Items against goal per account and month of activity.
WITH flat AS (SELECT line_item_id, unnest(review_attempts, recursive := true) FROM review_events),
pairs AS (SELECT line_item_id, reviewer_id, CAST(max(reviewed_at) AS DATE) AS d FROM flat
          WHERE reviewer_id IS NOT NULL GROUP BY ALL HAVING max(reviewed_at) IS NOT NULL),
per AS (SELECT reviewer_id, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS n FROM pairs GROUP BY ALL),
months AS (SELECT DISTINCT CAST(date_trunc('month', d) AS DATE) AS month FROM pairs),
grid AS (SELECT u.user_id, m.month, CAST(772 * (SELECT count(*) FROM range(CAST(date_trunc('month', m.month) AS DATE), CAST(last_day(m.month) AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY) AS r(x) WHERE isodow(x) <= 5) AS BIGINT) AS goal FROM user_accounts u CROSS JOIN months m)
SELECT g.user_id, g.month, CAST(coalesce(p.n, 0) AS BIGINT) AS items, g.goal AS monthly_goal,
       CAST((20000 * coalesce(p.n, 0) + g.goal) // (2 * g.goal) / 100.0 AS DECIMAL(27,2)) AS percent_to_goal
FROM grid g LEFT JOIN per p ON p.reviewer_id = g.user_id AND p.month = g.month
