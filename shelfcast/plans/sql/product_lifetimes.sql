SELECT
    product_id,
    min(sale_date) AS first_sale_date,
    max(sale_date) AS last_sale_date,
    count(*) AS active_days,
    fsum(total_quantity * avg_selling_price) AS total_revenue,
    list(total_quantity ORDER BY sale_date DESC) AS quantities
FROM core_sales_daily
GROUP BY ALL
