SELECT
    product_id, first_sale_date, last_sale_date, active_days,
    quantities[1] AS qty_lag1,
    ifnull(quantities[7], 0) AS qty_lag7,
    list_avg(quantities[:6]) AS rolling_mean_7,
    ifnull(list_stddev_samp(quantities[:6]), 0) AS rolling_std_7,
    list_avg(quantities) AS product_avg_qty
FROM product_lifetimes
