WITH pairs AS (
    SELECT feature, x, total_quantity AS y
    FROM ml_features UNPIVOT (x FOR feature IN (avg_selling_price, price_change_pct, discount_rate, demand_cov))
)
SELECT feature, count(x) AS pair_count, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM unnest(['avg_selling_price', 'price_change_pct', 'discount_rate', 'demand_cov']) AS wanted(feature)
LEFT JOIN pairs USING (feature)
GROUP BY ALL
