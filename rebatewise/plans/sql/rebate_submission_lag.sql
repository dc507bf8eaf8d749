-- Creation-to-submission lag of current rebates per supplier.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY rebate_id
      ORDER BY synced_at DESC NULLS LAST, status_enum NULLS LAST, supplier_id NULLS LAST, tenant_id NULLS LAST,
               submission_date NULLS LAST, created_on NULLS LAST, rebate_amount NULLS LAST, currency NULLS LAST,
               supplier_line_item_ids NULLS LAST) AS rn
    FROM rebates)
  WHERE rn = 1),
l AS (SELECT supplier_id, CAST(submission_date - created_on AS INTEGER) AS lag FROM cur)
SELECT supplier_id, CAST(count(*) AS BIGINT) AS rebates, CAST(count(lag) AS BIGINT) AS with_dates,
       avg(lag) AS mean_lag_days, min(lag) AS min_lag_days, max(lag) AS max_lag_days,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS negative_lags
FROM l GROUP BY supplier_id
