WITH members AS (
    SELECT 'lags' AS matrix, unnest(['total_quantity', 'qty_lag1', 'qty_lag7', 'qty_lag14', 'qty_lag28']) AS name
    UNION ALL SELECT 'rolling', unnest(['total_quantity', 'rolling_mean_7', 'rolling_mean_14', 'rolling_mean_30'])
),
cells AS (
    UNPIVOT (SELECT unnamed_0, sale_date, COLUMNS('total_quantity|qty_lag|rolling_mean')::DOUBLE FROM listing_features)
    ON COLUMNS(* EXCLUDE (unnamed_0, sale_date))
),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, corr(a.value, b.value) AS correlation
    FROM cells a
    JOIN cells b USING (unnamed_0, sale_date)
    GROUP BY ALL
    HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
SELECT matrix, column_a, column_b, correlation
FROM members a(matrix, column_a)
JOIN members b(matrix, column_b) USING (matrix)
LEFT JOIN pairs USING (column_a, column_b)
