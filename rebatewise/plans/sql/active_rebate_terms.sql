-- Active terms per rebate product.
SELECT product_id, global_product_catalog_id, t.term_id AS term_id
FROM (SELECT product_id, global_product_catalog_id, unnest(terms) AS t FROM rebate_products)
WHERE t.term_status = 'Active'
