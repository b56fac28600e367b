SELECT
    product_id,
    date_ AS sale_date,
    count(*) AS line_count,
    sum(procured_quantity)::BIGINT AS total_quantity,
    sum(unit_selling_price::DECIMAL(24, 2) * procured_quantity)::DECIMAL(28, 2) AS revenue,
    sum(ifnull(total_discount_amount, 0))::DECIMAL(28, 2) AS total_discount
FROM newest_feed_lines
WHERE date_ IS NOT NULL AND product_id IS NOT NULL
    AND procured_quantity > 0 AND unit_selling_price >= 0 AND total_weighted_landing_price >= 0
GROUP BY ALL
