SELECT
    sale_date AS origin_date,
    abc_xyz_class,
    count(*) AS product_count,
    count(*) FILTER (next_five_days <= reorder_qty) AS covered_count,
    sum(reorder_qty)::BIGINT AS ordered_units,
    sum(next_five_days)::BIGINT AS demand_units,
    sum(greatest(next_five_days - reorder_qty, 0))::BIGINT AS short_units
FROM undiscounted_orders
WHERE units > 0 AND dayname(sale_date) = 'Sunday'
    AND sale_date BETWEEN (SELECT min(sale_date) + 27 FROM stage_sales) AND (SELECT max(sale_date) - 5 FROM stage_sales)
GROUP BY ALL
