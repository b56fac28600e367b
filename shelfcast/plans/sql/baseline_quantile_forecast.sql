SELECT product_id, sale_date + 1 AS prediction_date, q10, q50, q90
FROM trailing_quantiles
QUALIFY sale_date = max(sale_date) OVER ()
