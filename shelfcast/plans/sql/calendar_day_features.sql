WITH calendar AS (
    SELECT product_id, unnest(generate_series(first_sale_date, end_date, INTERVAL 1 DAY))::DATE AS sale_date
    FROM (SELECT *, max(last_sale_date) OVER () AS end_date FROM product_lifetimes)
),
filled AS (
    SELECT
        calendar.*,
        if(calendar.sale_date = sold.sale_date, sold.total_quantity, 0) AS total_quantity,
        sold.avg_selling_price AS last_price,
        (calendar.sale_date - sold.sale_date)::INTEGER AS days_since_sale
    FROM calendar
    ASOF JOIN core_sales_daily sold ON calendar.product_id = sold.product_id AND calendar.sale_date >= sold.sale_date
)
SELECT
    *,
    lag(total_quantity, 1) OVER by_day AS qty_lag1,
    lag(total_quantity, 7) OVER by_day AS qty_lag7,
    lag(total_quantity, 28) OVER by_day AS qty_lag28,
    avg(total_quantity) OVER (by_day ROWS 7 PRECEDING EXCLUDE CURRENT ROW) AS mean_7_days,
    avg(total_quantity) OVER (by_day ROWS 30 PRECEDING EXCLUDE CURRENT ROW) AS mean_30_days
FROM filled
WINDOW by_day AS (PARTITION BY product_id ORDER BY sale_date)
