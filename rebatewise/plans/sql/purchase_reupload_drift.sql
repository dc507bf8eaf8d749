-- Lines uploaded more than once and those whose captured quantity or cost changed, per customer.
WITH numbered AS (
  SELECT line_item_guid, uploaded_at, customer_id,
         CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(quantity, ' ') AS DOUBLE) + 0 END AS quantity,
         CASE WHEN regexp_full_match(trim(unit_cost, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(trim(unit_cost, ' ') AS DOUBLE) + 0 END AS cost
  FROM (SELECT * FROM purchase_line_items UNION ALL BY NAME SELECT * FROM purchase_line_reuploads)),
lines AS (
  SELECT line_item_guid, count(DISTINCT quantity) > 1 AS q, count(DISTINCT cost) > 1 AS c
  FROM numbered GROUP BY ALL HAVING count(DISTINCT uploaded_at) > 1),
named AS (SELECT DISTINCT line_item_guid, customer_id FROM numbered WHERE customer_id IS NOT NULL)
SELECT customer_id, count(*) AS reuploaded_lines, count_if(q) AS quantity_changed, count_if(c) AS cost_changed,
       count_if(q OR c) AS drifted_lines
FROM lines LEFT JOIN named USING (line_item_guid)
GROUP BY customer_id
