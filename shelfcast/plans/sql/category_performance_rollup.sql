SELECT
    (3 - grouping(l0_category_id) - grouping(l1_category_id) - grouping(l2_category_id))::INTEGER AS tree_level,
    l0_category_id, l1_category_id, l2_category_id,
    sum(quantity)::BIGINT AS units,
    sum(selling_price::DECIMAL(24, 4) * quantity)::DECIMAL(28, 4) AS revenue,
    sum(ifnull(discount_amount, 0))::DECIMAL(28, 4) AS discount,
    sum(landing_cost)::DECIMAL(28, 4) AS cost,
    (revenue - discount - cost)::DECIMAL(28, 4) AS profit,
    count(DISTINCT product_id) AS product_count,
    count(DISTINCT customer_key) AS customer_count
FROM stage_sales
LEFT JOIN dedupe_product_master USING (product_id)
GROUP BY ROLLUP (l0_category_id, l1_category_id, l2_category_id)
HAVING count(*) > 0
