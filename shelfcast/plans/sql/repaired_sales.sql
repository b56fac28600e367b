SELECT
    id, date_ AS order_date, lower(trim(city_name, ' ')) AS city_name, order_id, cart_id, dim_customer_key,
    procured_quantity,
    line.unit_selling_price::DOUBLE AS unit_selling_price,
    line.total_discount_amount::DOUBLE AS total_discount_amount,
    line.product_id,
    coalesce(line.total_weighted_landing_price::DOUBLE, imputed_cost) AS total_weighted_landing_price,
    line.total_weighted_landing_price IS NULL AS cost_imputed,
    line.product_id NOT IN (SELECT product_id FROM stage_products) AS is_orphan
FROM raw_sales line
LEFT JOIN impute_landing_cost USING (id)
WHERE date_ IS NOT NULL AND line.product_id IS NOT NULL AND procured_quantity >= 0
    AND line.total_discount_amount BETWEEN 0 AND line.unit_selling_price
    AND coalesce(line.total_weighted_landing_price::DOUBLE, imputed_cost) >= 0
