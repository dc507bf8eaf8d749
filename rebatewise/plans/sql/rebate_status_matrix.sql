-- Current rebates submitted in September 2025 by status label and supplier A-J.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY rebate_id
      ORDER BY synced_at DESC NULLS LAST, status_enum NULLS LAST, supplier_id NULLS LAST, tenant_id NULLS LAST,
               submission_date NULLS LAST, created_on NULLS LAST, rebate_amount NULLS LAST, currency NULLS LAST,
               supplier_line_item_ids NULLS LAST) AS rn
    FROM rebates)
  WHERE rn = 1),
base AS (
  SELECT coalesce(CASE status_enum WHEN 1 THEN 'Draft' WHEN 2 THEN 'Pending' WHEN 3 THEN 'Supplier Disputed'
    WHEN 5 THEN 'Platform Declined' WHEN 6 THEN 'Supplier Approved' WHEN 7 THEN 'Platform Approved'
    WHEN 8 THEN 'Auto Approved' WHEN 9 THEN 'Payment Pending' WHEN 10 THEN 'Paid'
    ELSE CAST(status_enum AS VARCHAR) END, 'Unknown') AS rebate_status,
         CASE WHEN supplier_id BETWEEN 1 AND 10 THEN 'Supplier_' || chr(64 + CAST(supplier_id AS INTEGER))
              ELSE coalesce(CAST(supplier_id AS VARCHAR), 'Other') END AS supplier
  FROM cur
  WHERE submission_date >= DATE '2025-09-01' AND submission_date < DATE '2025-10-01'),
m AS (
  SELECT rebate_status,
    CAST(nullif(count(*) FILTER (WHERE supplier = 'Supplier_A'), 0) AS BIGINT) AS Supplier_A,
    CAST(nullif(count(*) FILTER (WHERE supplier = 'Supplier_B'), 0) AS BIGINT) AS Supplier_B,
    CAST(nullif(count(*) FILTER (WHERE supplier = 'Supplier_C'), 0) AS BIGINT) AS Supplier_C,
    CAST(nullif(count(*) FILTER (WHERE supplier = 'Supplier_D'), 0) AS BIGINT) AS Supplier_D,
    CAST(nullif(count(*) FILTER (WHERE supplier = 'Supplier_E'), 0) AS BIGINT) AS Supplier_E,
    CAST(nullif(count(*) FILTER (WHERE supplier = 'Supplier_F'), 0) AS BIGINT) AS Supplier_F,
    CAST(nullif(count(*) FILTER (WHERE supplier = 'Supplier_G'), 0) AS BIGINT) AS Supplier_G,
    CAST(nullif(count(*) FILTER (WHERE supplier = 'Supplier_H'), 0) AS BIGINT) AS Supplier_H,
    CAST(nullif(count(*) FILTER (WHERE supplier = 'Supplier_I'), 0) AS BIGINT) AS Supplier_I,
    CAST(nullif(count(*) FILTER (WHERE supplier = 'Supplier_J'), 0) AS BIGINT) AS Supplier_J
  FROM base GROUP BY rebate_status)
SELECT *, CAST(coalesce(Supplier_A, 0) + coalesce(Supplier_B, 0) + coalesce(Supplier_C, 0) + coalesce(Supplier_D, 0)
  + coalesce(Supplier_E, 0) + coalesce(Supplier_F, 0) + coalesce(Supplier_G, 0) + coalesce(Supplier_H, 0)
  + coalesce(Supplier_I, 0) + coalesce(Supplier_J, 0) AS BIGINT) AS total
FROM m ORDER BY rebate_status
