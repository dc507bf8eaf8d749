-- Rebate products whose catalog id matches no catalog product exactly.
SELECT product_id, global_product_catalog_id,
       CAST(coalesce(len(list_filter(terms, lambda t: t.term_status = 'Active')), 0) AS INTEGER) AS active_terms,
       EXISTS (SELECT 1 FROM product_catalog c WHERE lower(c.product_uuid) = lower(rp.global_product_catalog_id)) AS case_only
FROM rebate_products rp
WHERE global_product_catalog_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.product_uuid = rp.global_product_catalog_id)
