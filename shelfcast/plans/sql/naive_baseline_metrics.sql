SELECT split, count(*) AS row_count, avg(miss) AS mae, sqrt(avg(miss ^ 2)) AS rmse, 100 * avg(miss / total_quantity) AS mape
FROM (SELECT *, abs(total_quantity - qty_lag7) AS miss FROM model_input_split)
GROUP BY ALL
