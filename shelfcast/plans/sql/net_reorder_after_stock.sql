WITH shelves AS (
    SELECT DISTINCT ON (product_id, trim(city_name, ' ')) product_id, greatest(on_hand, 0) AS found
    FROM stock_counts
    WHERE counted_at IS NOT NULL AND on_hand IS NOT NULL
    ORDER BY counted_at DESC, count_id DESC
)
SELECT
    product_id, reorder_qty, ifnull(sum(found), 0)::BIGINT AS on_hand, count(found) AS cities_counted,
    greatest(reorder_qty - on_hand, 0) AS net_reorder_qty, on_hand / nullif(q50, 0) AS days_of_cover
FROM undiscounted_orders
LEFT JOIN shelves USING (product_id)
WHERE in_current_plan
GROUP BY product_id, reorder_qty, q50
