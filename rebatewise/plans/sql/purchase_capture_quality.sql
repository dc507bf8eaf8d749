-- Capture quality of quantity and unit cost per purchase day.
SELECT CAST(purchased_at AS DATE) AS purchase_day, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE coalesce(regexp_full_match(trim(quantity, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)) AS BIGINT) AS qty_numeric,
  CAST(count(*) FILTER (WHERE coalesce(regexp_full_match(trim(unit_cost, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)) AS BIGINT) AS cost_numeric,
  CAST(count(*) FILTER (WHERE coalesce(regexp_full_match(trim(quantity, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(quantity, ' ') AS DOUBLE) = 0, false)) AS BIGINT) AS qty_zero,
  CAST(count(*) FILTER (WHERE coalesce(regexp_full_match(trim(unit_cost, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(unit_cost, ' ') AS DOUBLE) = 0, false)) AS BIGINT) AS cost_zero,
  CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS qty_missing,
  CAST(count(*) FILTER (WHERE unit_cost IS NULL) AS BIGINT) AS cost_missing
FROM purchase_line_items GROUP BY ALL
