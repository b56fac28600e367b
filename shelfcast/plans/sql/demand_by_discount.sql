SELECT
    has_discount, count(*) AS row_count, avg(total_quantity) AS mean_quantity,
    avg(total_quantity) / (SELECT avg(total_quantity) FROM ml_features WHERE has_discount = 0) AS ratio_to_undiscounted
FROM ml_features
GROUP BY has_discount
