-- Current rebates and amounts per tenant, currency and submission month.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY rebate_id
      ORDER BY synced_at DESC NULLS LAST, status_enum NULLS LAST, supplier_id NULLS LAST, tenant_id NULLS LAST,
               submission_date NULLS LAST, created_on NULLS LAST, rebate_amount NULLS LAST, currency NULLS LAST,
               supplier_line_item_ids NULLS LAST) AS rn
    FROM rebates)
  WHERE rn = 1)
SELECT tenant_id, currency, CAST(date_trunc('month', submission_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS rebates,
       CAST(sum(rebate_amount) AS DECIMAL(22,2)) AS amount
FROM cur WHERE submission_date IS NOT NULL GROUP BY ALL
