-- Current rebates by status label and tenant 1-5, with an all-tenant total.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY rebate_id
      ORDER BY synced_at DESC NULLS LAST, status_enum NULLS LAST, supplier_id NULLS LAST, tenant_id NULLS LAST,
               submission_date NULLS LAST, created_on NULLS LAST, rebate_amount NULLS LAST, currency NULLS LAST,
               supplier_line_item_ids NULLS LAST) AS rn
    FROM rebates)
  WHERE rn = 1),
base AS (SELECT coalesce(CASE status_enum WHEN 1 THEN 'Draft' WHEN 2 THEN 'Pending' WHEN 3 THEN 'Supplier Disputed'
    WHEN 5 THEN 'Platform Declined' WHEN 6 THEN 'Supplier Approved' WHEN 7 THEN 'Platform Approved'
    WHEN 8 THEN 'Auto Approved' WHEN 9 THEN 'Payment Pending' WHEN 10 THEN 'Paid'
    ELSE CAST(status_enum AS VARCHAR) END, 'Unknown') AS rebate_status, tenant_id FROM cur)
SELECT rebate_status,
  CAST(nullif(count(*) FILTER (WHERE tenant_id = 1), 0) AS BIGINT) AS tenant_1,
  CAST(nullif(count(*) FILTER (WHERE tenant_id = 2), 0) AS BIGINT) AS tenant_2,
  CAST(nullif(count(*) FILTER (WHERE tenant_id = 3), 0) AS BIGINT) AS tenant_3,
  CAST(nullif(count(*) FILTER (WHERE tenant_id = 4), 0) AS BIGINT) AS tenant_4,
  CAST(nullif(count(*) FILTER (WHERE tenant_id = 5), 0) AS BIGINT) AS tenant_5,
  CAST(count(*) AS BIGINT) AS total
FROM base GROUP BY rebate_status ORDER BY rebate_status
