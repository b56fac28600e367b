SELECT * FROM ml_features QUALIFY dense_rank() OVER (PARTITION BY product_id ORDER BY sale_date) > 28
