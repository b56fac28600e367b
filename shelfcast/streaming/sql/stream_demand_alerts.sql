SELECT product_id, sale_date, total_quantity, q90, total_quantity - q90 AS excess
FROM stream_sales_daily
JOIN baseline_quantile_forecast USING (product_id)
WHERE sale_date >= prediction_date AND total_quantity > q90
