SELECT id, date_, product_id, procured_quantity, unit_selling_price, id IN (SELECT id FROM valid_lines) AS passes_staging
FROM raw_sales
ANTI JOIN raw_products USING (product_id)
WHERE product_id IS NOT NULL
