-- A row of nulls changes no figure, and gives an empty table its report.
WITH padded AS (FROM ml_features UNION ALL BY NAME SELECT NULL AS product_id),
frequencies AS (
    SELECT column_name, value, count(value) AS n
    FROM (SELECT COLUMNS('^sale_date$|^brand_name$|_class$')::VARCHAR FROM padded)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    column_name, sum(n)::BIGINT AS value_count, nullif(count(value), 0) AS distinct_count,
    first(value ORDER BY n DESC, value) AS top_value, nullif(max(n), 0) AS top_count
FROM frequencies
GROUP BY ALL
UNION ALL BY NAME
SELECT
    column_name, count(value) AS value_count, favg(value) AS mean_value, stddev_samp(value) AS stddev_value,
    min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (SELECT COLUMNS(* EXCLUDE (sale_date, brand_name, abc_class, xyz_class, abc_xyz_class))::DOUBLE FROM padded)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
