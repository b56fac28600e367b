SELECT
    sale_date, day_of_week, month, is_weekend, week_of_year, qty_lag1, qty_lag7, rolling_mean_7, rolling_std_7,
    avg_selling_price, ifnull(discount_rate, 0) AS discount_rate, has_discount,
    ifnull(price_change_pct, 0) AS price_change_pct, product_avg_qty, product_id,
    ifnull(l1_category_id, 0) AS l1_category_id, ifnull(l2_category_id, 0) AS l2_category_id, product_age_days,
    total_quantity, ln(1 + total_quantity) AS log_quantity,
    if(max(sale_date) OVER () - sale_date >= 30, 'train', 'test') AS split
FROM ml_features
