-- Current rebates and amounts per submission month and status label.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY rebate_id
      ORDER BY synced_at DESC NULLS LAST, status_enum NULLS LAST, supplier_id NULLS LAST, tenant_id NULLS LAST,
               submission_date NULLS LAST, created_on NULLS LAST, rebate_amount NULLS LAST, currency NULLS LAST,
               supplier_line_item_ids NULLS LAST) AS rn
    FROM rebates)
  WHERE rn = 1)
SELECT CAST(date_trunc('month', submission_date) AS DATE) AS month, coalesce(CASE status_enum WHEN 1 THEN 'Draft' WHEN 2 THEN 'Pending' WHEN 3 THEN 'Supplier Disputed'
    WHEN 5 THEN 'Platform Declined' WHEN 6 THEN 'Supplier Approved' WHEN 7 THEN 'Platform Approved'
    WHEN 8 THEN 'Auto Approved' WHEN 9 THEN 'Payment Pending' WHEN 10 THEN 'Paid'
    ELSE CAST(status_enum AS VARCHAR) END, 'Unknown') AS rebate_status,
       CAST(count(*) AS BIGINT) AS rebates, CAST(sum(rebate_amount) AS DECIMAL(22,2)) AS amount
FROM cur WHERE submission_date IS NOT NULL
GROUP BY ALL
