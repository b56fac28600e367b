WITH days AS (
    SELECT
        *,
        ifnull(round(discount_rate, 9) >= 0.05, false) AS promoted,
        avg(total_quantity) FILTER (NOT promoted) OVER (PARTITION BY product_id) AS usual
    FROM core_sales_daily
)
SELECT
    l1_category_id,
    count(DISTINCT product_id) AS product_count,
    count(*) AS promotion_days,
    sum(total_discount) AS discount_given,
    sum(total_quantity)::BIGINT AS promotion_units,
    sum(usual) AS usual_units,
    promotion_units / usual_units - 1 AS uplift
FROM days
JOIN dedupe_product_master USING (product_id)
WHERE promoted AND usual IS NOT NULL AND l1_category_id IS NOT NULL
GROUP BY l1_category_id
