-- Current rebates waiting in Pending or Supplier Disputed per supplier, with days in that status.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY rebate_id
      ORDER BY synced_at DESC NULLS LAST, status_enum NULLS LAST, supplier_id NULLS LAST, tenant_id NULLS LAST,
               submission_date NULLS LAST, created_on NULLS LAST, rebate_amount NULLS LAST, currency NULLS LAST,
               supplier_line_item_ids NULLS LAST) AS rn
    FROM rebates)
  WHERE rn = 1),
w AS (SELECT rebate_id, supplier_id, status_enum AS st FROM cur WHERE status_enum IN (2, 3)),
v AS (SELECT r.rebate_id, r.status_enum, r.synced_at, w.st FROM rebates r JOIN w ON r.rebate_id = w.rebate_id),
o AS (SELECT rebate_id, max(synced_at) FILTER (WHERE status_enum IS DISTINCT FROM st) AS other FROM v GROUP BY rebate_id),
s AS (SELECT v.rebate_id, min(v.synced_at) AS since FROM v JOIN o ON v.rebate_id = o.rebate_id
      WHERE v.status_enum = v.st AND (o.other IS NULL OR v.synced_at >= o.other) GROUP BY v.rebate_id),
a AS (SELECT max(CAST(synced_at AS DATE)) AS as_of FROM rebates)
SELECT w.supplier_id, CASE w.st WHEN 2 THEN 'Pending' ELSE 'Supplier Disputed' END AS rebate_status,
       CAST(count(*) AS BIGINT) AS waiting, avg(CAST(a.as_of - CAST(s.since AS DATE) AS INTEGER)) AS mean_days_waiting,
       max(CAST(a.as_of - CAST(s.since AS DATE) AS INTEGER)) AS max_days_waiting
FROM w JOIN s ON w.rebate_id = s.rebate_id CROSS JOIN a
GROUP BY ALL
