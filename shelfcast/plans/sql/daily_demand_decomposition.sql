WITH trends AS (
    SELECT
        *,
        row_number() OVER (ORDER BY sale_date) % 7 AS phase,
        if(count(*) OVER centred = 7, avg(observed) OVER centred, NULL) AS trend
    FROM (SELECT sale_date, sum(total_quantity)::BIGINT AS observed FROM ml_features GROUP BY ALL)
    WINDOW centred AS (ORDER BY sale_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    QUALIFY count(*) OVER () >= 14
),
effects AS (
    SELECT phase, avg(observed - trend) - avg(avg(observed - trend)) OVER () AS effect FROM trends GROUP BY phase
)
SELECT
    sale_date, observed, round(trends.trend, 6) AS trend, round(effect, 6) AS seasonal,
    round(observed - trends.trend - effect, 6) AS residual
FROM trends
JOIN effects USING (phase)
