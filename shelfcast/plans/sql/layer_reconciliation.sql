WITH ledger AS (
    SELECT date_ AS sale_date, 1 AS raw_lines FROM raw_sales
    UNION ALL BY NAME
    SELECT
        sale_date, 1 AS staged_lines, quantity AS staged_units,
        if(master_rows IS NULL, quantity, 0) AS orphan_units, quantity * (master_rows - 1) AS repeated_units
    FROM stage_sales LEFT JOIN dedupe_product_master USING (product_id)
    UNION ALL BY NAME SELECT sale_date, total_quantity AS daily_units FROM core_sales_daily
    UNION ALL BY NAME SELECT sale_date, total_quantity AS city_units FROM core_sales_daily_city
    UNION ALL BY NAME SELECT sale_date, total_quantity AS feature_units FROM ml_features
)
SELECT
    sale_date, raw_lines, staged_lines, raw_lines - staged_lines AS dropped_lines,
    staged_units, daily_units, city_units, feature_units, orphan_units, repeated_units,
    staged_units = ALL (SELECT unnest([daily_units, city_units, feature_units + orphan_units - repeated_units])) AS balanced
FROM (SELECT sale_date, sum(ifnull(COLUMNS('_lines|_units'), 0))::BIGINT FROM ledger GROUP BY sale_date)
