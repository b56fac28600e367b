-- Segments of every calendar month, and of the whole history under a null month.
WITH figures AS (
    SELECT
        product_id,
        date_trunc('month', sale_date)::DATE AS month_start,
        fsum(total_quantity * avg_selling_price) AS total_revenue,
        mean(total_quantity) AS mean_daily_qty,
        stddev_samp(total_quantity) AS std_daily_qty,
        ifnull(std_daily_qty / mean_daily_qty, 0) AS cov
    FROM core_sales_daily
    GROUP BY product_id, ROLLUP (month_start)
),
shares AS (
    SELECT *, ifnull(round(sum(total_revenue) OVER ranking / nullif(sum(total_revenue) OVER span, 0), 9), 1) AS share
    FROM figures
    WINDOW span AS (PARTITION BY month_start), ranking AS (span ORDER BY round(total_revenue, 6) DESC, product_id)
)
SELECT
    * EXCLUDE (share),
    'ABC'[1 + (share > 0.80)::INTEGER + (share > 0.95)::INTEGER] AS abc_class,
    'XYZ'[1 + (round(cov, 9) >= 0.5)::INTEGER + (round(cov, 9) >= 1)::INTEGER] AS xyz_class,
    abc_class || xyz_class AS abc_xyz_class
FROM shares
