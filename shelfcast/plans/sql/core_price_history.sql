SELECT
    sale_date, product_id,
    avg_selling_price AS avg_price, min_selling_price AS min_price, max_selling_price AS max_price,
    avg_landing_cost AS avg_cost, avg_margin_pct AS margin_pct, discount_rate, has_discount
FROM core_sales_daily
