WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY sale_date) AS day, count(DISTINCT sale_date) OVER () AS last_day
    FROM core_sales_daily
),
gaps AS (
    SELECT
        product_id,
        sale_date AS last_sale_date,
        lead(sale_date) OVER by_day AS next_sale_date,
        (ifnull(lead(day) OVER by_day - 1, last_day) - day)::INTEGER AS idle_days,
        day - first(day) OVER by_day + 1 AS span,
        ((span - count(*) OVER by_day + 1) / (span + 2)) ^ idle_days AS chance,
        idle_days * sum(total_quantity) OVER by_day / span AS lost_units
    FROM numbered
    WINDOW by_day AS (PARTITION BY product_id ORDER BY sale_date)
)
SELECT * EXCLUDE (span) FROM gaps WHERE round(chance, 9) < 0.001
