-- Rebates back in Pending or Supplier Disputed after their first approved version, per current supplier.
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
               max(synced_at) FILTER (WHERE status_enum IN (2, 3)) AS waiting
        FROM rebates GROUP BY rebate_id),
f AS (SELECT cur.supplier_id, coalesce(per.waiting > per.approved, false) AS regressed
      FROM per JOIN cur ON per.rebate_id = cur.rebate_id WHERE per.approved IS NOT NULL)
SELECT supplier_id, CAST(count(*) AS BIGINT) AS approved_rebates, CAST(count(*) FILTER (WHERE regressed) AS BIGINT) AS regressed_rebates,
       count(*) FILTER (WHERE regressed) / count(*) AS regressed_share
FROM f GROUP BY supplier_id
