SELECT
    product_id, sale_date, l1_category_id, avg_selling_price, total_quantity,
    ln(1 + avg_selling_price) AS log_selling_price, ln(1 + total_quantity) AS log_quantity
FROM ml_features
QUALIFY count(DISTINCT avg_selling_price) OVER (PARTITION BY product_id) > 3
