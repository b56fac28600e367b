WITH quotas AS (
    SELECT
        product_id, city_name, reorder_qty, sum(quantity)::BIGINT AS city_units,
        reorder_qty * sum(quantity) // sum(sum(quantity)) OVER (PARTITION BY product_id) AS whole,
        reorder_qty * sum(quantity) % sum(sum(quantity)) OVER (PARTITION BY product_id) AS remainder
    FROM (SELECT product_id, reorder_qty FROM undiscounted_orders WHERE in_current_plan AND reorder_qty > 0)
    JOIN stage_sales USING (product_id)
    GROUP BY product_id, city_name, reorder_qty
)
SELECT
    product_id, city_name, reorder_qty, city_units,
    (whole + if(row_number() OVER queue + sum(whole) OVER cities <= reorder_qty, 1, 0))::BIGINT AS allocated_qty
FROM quotas
WINDOW cities AS (PARTITION BY product_id), queue AS (cities ORDER BY remainder DESC, city_units DESC, city_name NULLS LAST)
