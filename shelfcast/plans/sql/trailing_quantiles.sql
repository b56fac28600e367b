-- For every calendar day since a product's first sale: the quantiles of the 28 days ending on it, and what came next.
WITH periods AS (
    SELECT
        product_id,
        sale_date,
        list_resize(list(total_quantity) OVER (by_day ROWS 27 PRECEDING), 28, 0) AS sold,
        sum(total_quantity) OVER (by_day ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS next_five_days
    FROM calendar_day_features
    WINDOW by_day AS (PARTITION BY product_id ORDER BY sale_date)
)
SELECT
    product_id, sale_date, list_sum(sold) AS units, next_five_days,
    round(list_aggregate(sold, 'quantile_cont', 0.1), 1) AS q10,
    round(list_aggregate(sold, 'quantile_cont', 0.5), 1) AS q50,
    round(list_aggregate(sold, 'quantile_cont', 0.9), 1) AS q90
FROM periods
