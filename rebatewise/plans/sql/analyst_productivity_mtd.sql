-- Month-to-date items per rostered analyst against the October 2025 goal (as of 2025-10-20).
WITH roster(roster_first, roster_last) AS (VALUES ('Tamsel','Quorrin'), ('Brivan','Osterly'), ('Keldra','Maunsey'),
  ('Odrin','Palvecki'), ('Saphine','Trelloway'), ('Jorvik','Emberline'), ('Lunetta','Gravosch'), ('Piers','Wandelmo'),
  ('Caddy','Rhoston'), ('Marro','Fenwhistle'), ('Ysolde','Brackwin'), ('Tobin','Hallowmere'), ('Quill','Nobody')), flat AS (SELECT line_item_id, unnest(review_attempts, recursive := true) FROM review_events),
pairs AS (SELECT line_item_id, reviewer_id, CAST(max(reviewed_at) AS DATE) AS d FROM flat
          WHERE reviewer_id IS NOT NULL GROUP BY ALL HAVING max(reviewed_at) IS NOT NULL),
members AS (SELECT u.user_id, u.first_name || ' ' || u.last_name AS analyst FROM user_accounts u JOIN roster r
            ON lower(u.first_name) = lower(r.roster_first) AND lower(u.last_name) = lower(r.roster_last)),
counts AS (SELECT reviewer_id, count(*) AS n FROM pairs WHERE d BETWEEN DATE '2025-10-01' AND DATE '2025-10-20' GROUP BY ALL),
g AS (SELECT CAST(772 * (SELECT count(*) FROM range(CAST(date_trunc('month', DATE '2025-10-01') AS DATE), CAST(last_day(DATE '2025-10-01') AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY) AS r(x) WHERE isodow(x) <= 5) AS BIGINT) AS goal)
SELECT m.analyst, CAST(coalesce(c.n, 0) AS BIGINT) AS mtd_total, g.goal AS monthly_goal,
       CAST((20000 * coalesce(c.n, 0) + g.goal) // (2 * g.goal) / 100.0 AS DECIMAL(27,2)) AS percent_to_goal
FROM members m CROSS JOIN g LEFT JOIN counts c ON c.reviewer_id = m.user_id
ORDER BY m.analyst
