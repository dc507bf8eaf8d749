-- Per supplier totals of current rebates with the supplier's name.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY rebate_id
      ORDER BY synced_at DESC NULLS LAST, status_enum NULLS LAST, supplier_id NULLS LAST, tenant_id NULLS LAST,
               submission_date NULLS LAST, created_on NULLS LAST, rebate_amount NULLS LAST, currency NULLS LAST,
               supplier_line_item_ids NULLS LAST) AS rn
    FROM rebates)
  WHERE rn = 1),
names AS (
  SELECT supplier_id, string_agg(supplier_name, ' / ' ORDER BY supplier_name) AS supplier_name
  FROM (SELECT DISTINCT supplier_id, supplier_name FROM rebate_suppliers WHERE supplier_name IS NOT NULL)
  GROUP BY supplier_id),
t AS (
  SELECT supplier_id, CAST(count(*) AS BIGINT) AS rebates,
         CAST(count(*) FILTER (WHERE status_enum = 10) AS BIGINT) AS paid,
         CAST(sum(rebate_amount) AS DECIMAL(22,2)) AS amount
  FROM cur GROUP BY supplier_id)
SELECT t.supplier_id, n.supplier_name, t.rebates, t.paid, t.amount
FROM t LEFT JOIN names n ON t.supplier_id = n.supplier_id
