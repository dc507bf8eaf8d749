-- Fetch outcome summary per scraped page.
WITH sd AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY product_id) AS k FROM website_products_scrape) WHERE k = 1),
c AS (SELECT product_url, unnest(CASE WHEN len(fetch_checks) > 0 THEN fetch_checks ELSE [NULL] END) AS e FROM sd),
l AS (SELECT product_url, e.status AS last_status FROM (
        SELECT *, row_number() OVER (PARTITION BY product_url ORDER BY e.checked_at DESC NULLS LAST, e.status NULLS LAST) AS rn
        FROM c WHERE e IS NOT NULL) WHERE rn = 1),
a AS (SELECT product_url, count(e) AS checks, count(*) FILTER (WHERE e.status = 'Success') AS successes,
             count(DISTINCT e.status) AS statuses FROM c GROUP BY product_url)
SELECT a.product_url, CAST(checks AS BIGINT) AS checks, CAST(successes AS BIGINT) AS successes, l.last_status,
       successes > 0 AS admitted, statuses >= 2 AS conflicting
FROM a LEFT JOIN l ON a.product_url = l.product_url
