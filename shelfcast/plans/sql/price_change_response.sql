WITH changes AS (
    SELECT
        product_id,
        sale_date,
        lag(avg_selling_price) OVER (PARTITION BY product_id ORDER BY sale_date) AS old_price,
        avg_selling_price AS new_price,
        (new_price - old_price) / nullif(old_price, 0) AS price_change_pct
    FROM core_sales_daily
    QUALIFY abs(round(price_change_pct, 9)) >= 0.1
        AND sale_date BETWEEN min(sale_date) OVER () + 7 AND max(sale_date) OVER () - 6
)
SELECT
    changes.*,
    sum(if(nearby.sale_date < changes.sale_date, total_quantity, 0))::BIGINT AS units_before,
    sum(if(nearby.sale_date < changes.sale_date, 0, total_quantity))::BIGINT AS units_after
FROM changes
JOIN core_sales_daily nearby
    ON nearby.product_id = changes.product_id AND nearby.sale_date - changes.sale_date BETWEEN -7 AND 6
GROUP BY ALL
