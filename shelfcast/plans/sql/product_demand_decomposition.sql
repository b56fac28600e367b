WITH trends AS (
    SELECT
        product_id, sale_date, total_quantity AS observed, dayofweek(sale_date) AS phase,
        if(count(*) OVER centred = 7, avg(total_quantity) OVER centred, NULL) AS trend
    FROM calendar_day_features
    JOIN product_lifetimes USING (product_id)
    WHERE sale_date <= last_sale_date AND last_sale_date - first_sale_date >= 13
    WINDOW centred AS (PARTITION BY product_id ORDER BY sale_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
),
effects AS (
    SELECT product_id, phase, avg(observed - trend) - avg(avg(observed - trend)) OVER (PARTITION BY product_id) AS effect
    FROM trends
    GROUP BY product_id, phase
)
SELECT
    product_id, sale_date, observed, round(trends.trend, 6) AS trend, round(effect, 6) AS seasonal,
    round(observed - trends.trend - effect, 6) AS residual
FROM trends
JOIN effects USING (product_id, phase)
