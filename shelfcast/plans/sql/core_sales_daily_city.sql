SELECT
    sale_date,
    product_id,
    city_name,
    sum(quantity)::BIGINT AS total_quantity,
    sum(selling_price) / count(*) AS avg_selling_price,
    sum(discount_amount)::DOUBLE AS total_discount,
    list_unique(list(order_id))::BIGINT AS num_orders,
    list_unique(list(customer_key))::BIGINT AS num_customers
FROM valid_lines
GROUP BY ALL
