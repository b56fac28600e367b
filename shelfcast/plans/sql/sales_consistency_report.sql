WITH line_faults AS (
    SELECT
        procured_quantity < 0 AS negative_quantity,
        unit_selling_price < 0 AS negative_price,
        total_discount_amount < 0 AS negative_discount,
        total_discount_amount > unit_selling_price AS discount_above_price,
        if(product_id IS NULL, NULL, product_id NOT IN (SELECT product_id FROM stage_products)) AS orphan_product,
        id NOT IN (SELECT id FROM valid_lines) AS dropped_by_staging
    FROM raw_sales
),
listing_faults AS (
    SELECT
        product_id IS NULL AS missing_product_id,
        if(product_id IS NULL, NULL, row_number() OVER (PARTITION BY product_id) > 1) AS repeated_product_id
    FROM raw_products
),
outcomes AS (
    SELECT [count(COLUMNS(*)), count(nullif(COLUMNS(*), false))]
    FROM (FROM line_faults UNION ALL BY NAME FROM listing_faults)
)
SELECT rule, counts[1] AS checked_rows, counts[2] AS failed_rows, counts[2] = 0 AS passed
FROM outcomes UNPIVOT (counts FOR rule IN (COLUMNS(*)))
