-- The mean price is one division of whole numbers, so that equal means are equal doubles.
WITH sums AS (
    SELECT
        sale_date, product_id, count(*) AS lines, sum(quantity) AS units, sum(discount_amount)::DOUBLE AS discount,
        sum(selling_price::DECIMAL(24, 4) * quantity)::DOUBLE AS revenue, list(selling_price) AS prices,
        sum(landing_cost) AS costs, sum(gross_margin) AS margins, list(margin_pct) AS margin_shares,
        list(order_id) AS order_ids, list(customer_key) AS customers, list(city_name) AS cities
    FROM valid_lines
    GROUP BY ALL
)
SELECT
    sale_date,
    product_id,
    units::BIGINT AS total_quantity,
    (list_sum(prices) * 100)::HUGEINT / (lines * 100) AS avg_selling_price,
    list_min(prices)::DOUBLE AS min_selling_price,
    list_max(prices)::DOUBLE AS max_selling_price,
    discount AS total_discount,
    costs / lines AS avg_landing_cost,
    margins / lines AS avg_gross_margin,
    list_avg(margin_shares) AS avg_margin_pct,
    list_unique(order_ids)::BIGINT AS num_orders,
    list_unique(customers)::BIGINT AS num_customers,
    list_unique(cities)::BIGINT AS num_cities,
    if(discount > 0, 1, 0) AS has_discount,
    if(revenue > 0, discount / revenue, NULL) AS discount_rate
FROM sums
