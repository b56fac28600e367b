SELECT * EXCLUDE (unnamed_0)
FROM listing_features
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sale_date DESC, unnamed_0 DESC) = 1
