SELECT
    sale_date + 1 AS prediction_date,
    dayofweek(prediction_date)::INTEGER AS day_of_week,
    month(prediction_date)::INTEGER AS month,
    (isodow(prediction_date) >= 6)::INTEGER AS is_weekend,
    weekofyear(prediction_date)::INTEGER AS week_of_year,
    quantities[1] AS qty_lag1,
    ifnull(quantities[7], 0) AS qty_lag7,
    list_avg(quantities[:6]) AS rolling_mean_7,
    ifnull(list_stddev_samp(quantities[:6]), 0) AS rolling_std_7,
    avg_selling_price,
    ifnull(discount_rate, 0) AS discount_rate,
    has_discount,
    0::DOUBLE AS price_change_pct,
    list_avg(quantities) AS product_avg_qty,
    product_id,
    ifnull(l1_category_id, 0) AS l1_category_id,
    ifnull(l2_category_id, 0) AS l2_category_id,
    product_age_days + 1 AS product_age_days
FROM latest_features
JOIN product_lifetimes USING (product_id)
