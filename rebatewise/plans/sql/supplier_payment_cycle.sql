-- Days from first approved version to first paid version of each rebate, per current supplier.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY rebate_id
      ORDER BY synced_at DESC NULLS LAST, status_enum NULLS LAST, supplier_id NULLS LAST, tenant_id NULLS LAST,
               submission_date NULLS LAST, created_on NULLS LAST, rebate_amount NULLS LAST, currency NULLS LAST,
               supplier_line_item_ids NULLS LAST) AS rn
    FROM rebates)
  WHERE rn = 1),
per AS (SELECT rebate_id, min(synced_at) FILTER (WHERE status_enum IN (6, 7, 8)) AS approved,
               min(synced_at) FILTER (WHERE status_enum = 10) AS paid
        FROM rebates GROUP BY rebate_id),
cyc AS (SELECT rebate_id, CAST(CAST(paid AS DATE) - CAST(approved AS DATE) AS INTEGER) AS days FROM per WHERE paid >= approved)
SELECT cur.supplier_id, CAST(count(*) AS BIGINT) AS paid_rebates, avg(days) AS mean_days, min(days) AS min_days,
       max(days) AS max_days
FROM cyc JOIN cur ON cyc.rebate_id = cur.rebate_id GROUP BY cur.supplier_id
