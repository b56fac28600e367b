-- A row of nulls changes no figure, and gives an empty table its report.
WITH padded AS (FROM raw_sales UNION ALL BY NAME SELECT NULL AS id)
SELECT
    column_name, count(value) AS value_count, min(value) AS min_value, max(value) AS max_value,
    favg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM (SELECT COLUMNS(* EXCLUDE (date_, city_name))::DOUBLE FROM padded)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
