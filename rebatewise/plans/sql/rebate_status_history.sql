-- Periods in which each rebate kept its status, from the lowest status (NULL last) of every sync time.
WITH syncs AS (
  SELECT rebate_id, synced_at, min(status_enum) AS status_enum FROM rebates GROUP BY ALL),
marked AS (
  SELECT *, row_number() OVER w = 1 OR status_enum IS DISTINCT FROM lag(status_enum) OVER w AS starts
  FROM syncs WINDOW w AS (PARTITION BY rebate_id ORDER BY synced_at)),
periods AS (
  SELECT rebate_id, synced_at AS valid_from, lead(synced_at) OVER (PARTITION BY rebate_id ORDER BY synced_at) AS valid_to,
         status_enum
  FROM marked WHERE starts)
SELECT rebate_id, valid_from, valid_to, status_enum,
       CASE status_enum WHEN 1 THEN 'Draft' WHEN 2 THEN 'Pending' WHEN 3 THEN 'Supplier Disputed'
         WHEN 5 THEN 'Platform Declined' WHEN 6 THEN 'Supplier Approved' WHEN 7 THEN 'Platform Approved'
         WHEN 8 THEN 'Auto Approved' WHEN 9 THEN 'Payment Pending' WHEN 10 THEN 'Paid'
         ELSE CAST(status_enum AS VARCHAR) END AS rebate_status_label,
       valid_to IS NULL AS is_current
FROM periods
