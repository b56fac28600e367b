SELECT dimension, dimension_value, count(*) AS row_count, avg(total_quantity) AS mean_quantity
FROM ml_features UNPIVOT (dimension_value FOR dimension IN (day_of_week, month))
GROUP BY ALL
