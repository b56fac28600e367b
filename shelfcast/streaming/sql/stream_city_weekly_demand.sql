SELECT
    window_start,
    window_start + 6 AS window_end,
    city_name,
    count(*) AS line_count,
    sum(quantity)::BIGINT AS total_quantity,
    sum(selling_price::DECIMAL(24, 2) * quantity)::DECIMAL(28, 2) AS revenue
FROM (SELECT *, sale_date - unnest(range(7))::INTEGER AS window_start FROM stage_sales)
GROUP BY ALL
