-- The feature table with each row's listing number. The lists hold a product's earlier sale days, newest first.
WITH history AS (
    SELECT
        *,
        list(total_quantity) OVER earlier AS sold,
        list(avg_selling_price) OVER earlier AS prices,
        list(has_discount) OVER earlier AS discounts,
        list(discount_rate) OVER earlier AS rates
    FROM core_sales_daily
    WINDOW earlier AS (PARTITION BY product_id ORDER BY sale_date DESC ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT
    unnamed_0, sale_date, product_id, total_quantity, ifnull(list_avg(sold), 0) AS product_avg_qty,
    avg_selling_price, total_discount, avg_landing_cost, avg_margin_pct, has_discount, discount_rate,
    num_orders, num_cities,
    dayofweek(sale_date)::INTEGER AS day_of_week,
    month(sale_date)::INTEGER AS month,
    year(sale_date)::INTEGER AS year,
    dayofyear(sale_date)::INTEGER AS day_of_year,
    weekofyear(sale_date)::INTEGER AS week_of_year,
    (isodow(sale_date) >= 6)::INTEGER AS is_weekend,
    ifnull(sold[1], 0) AS qty_lag1,
    ifnull(sold[7], 0) AS qty_lag7,
    ifnull(sold[14], 0) AS qty_lag14,
    ifnull(sold[28], 0) AS qty_lag28,
    ifnull(prices[1], 0) AS price_lag1,
    ifnull(prices[7], 0) AS price_lag7,
    ifnull(discounts[1], 0) AS discount_lag1,
    ifnull(rates[1], 0) AS discount_rate_lag1,
    ifnull(list_avg(sold[:6]), 0) AS rolling_mean_7,
    ifnull(list_avg(sold[:13]), 0) AS rolling_mean_14,
    ifnull(list_avg(sold[:29]), 0) AS rolling_mean_30,
    ifnull(list_stddev_samp(sold[:6]), 0) AS rolling_std_7,
    ifnull(list_stddev_samp(sold[:29]), 0) AS rolling_std_30,
    ifnull(list_max(sold[:29]), 0) AS rolling_max_30,
    if(prices[1] > 0, (avg_selling_price - prices[1]) / prices[1], NULL) AS price_change_pct,
    l0_category_id, l1_category_id, l2_category_id, brand_name,
    date_diff('day', first_sale_date, sale_date)::INTEGER AS product_age_days,
    abc_class, xyz_class, abc_xyz_class, cov AS demand_cov
FROM history
JOIN cleaned_listings USING (product_id)
JOIN product_lifetimes USING (product_id)
JOIN abc_xyz_segments USING (product_id)
