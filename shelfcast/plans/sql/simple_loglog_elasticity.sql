SELECT
    l1_category_id,
    count(*) AS n_obs,
    round(regr_slope(log_quantity, log_selling_price), 6) AS slope,
    round(regr_intercept(log_quantity, log_selling_price), 6) AS intercept,
    round(if(min(log_quantity) = max(log_quantity), 1, regr_r2(log_quantity, log_selling_price)), 6) AS r2
FROM price_varied_log_rows
WHERE l1_category_id IS NOT NULL
GROUP BY ALL
