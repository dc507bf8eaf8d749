-- Purchase lines with a numerically zero quantity or unit cost.
SELECT line_item_guid, quantity, unit_cost, coalesce(regexp_full_match(trim(quantity, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(quantity, ' ') AS DOUBLE) = 0, false) AS zero_quantity, coalesce(regexp_full_match(trim(unit_cost, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(unit_cost, ' ') AS DOUBLE) = 0, false) AS zero_cost
FROM purchase_line_items WHERE coalesce(regexp_full_match(trim(quantity, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(quantity, ' ') AS DOUBLE) = 0, false) OR coalesce(regexp_full_match(trim(unit_cost, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(unit_cost, ' ') AS DOUBLE) = 0, false)
