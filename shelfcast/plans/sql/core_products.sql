SELECT * EXCLUDE (quantities), list_avg(quantities) AS avg_daily_qty
FROM stage_products
LEFT JOIN product_lifetimes USING (product_id)
