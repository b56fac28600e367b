WITH donors AS (
    SELECT product_id, unit_selling_price AS price, total_weighted_landing_price AS cost FROM raw_sales WHERE cost >= 0
),
estimates AS (
    SELECT
        id,
        product_id,
        (SELECT avg(cost) FROM donors WHERE donors.product_id = line.product_id) AS by_product_mean,
        if(unit_selling_price >= 0, unit_selling_price, NULL)
            * (SELECT sum(cost) / sum(price) FROM donors WHERE price > 0) AS by_price_share
    FROM raw_sales line
    WHERE total_weighted_landing_price IS NULL
)
SELECT
    *,
    coalesce(by_product_mean, by_price_share) AS imputed_cost,
    if(by_product_mean IS NOT NULL, 'product_mean', if(by_price_share IS NOT NULL, 'price_share', 'drop')) AS method
FROM estimates
