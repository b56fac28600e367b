WITH records AS (
    SELECT line_id, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM products_csv
    WHERE NOT starts_with(line, 'Unnamed: 0,') AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){13}')
),
texts AS (
    SELECT line_id, [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '') FOR x IN fields] AS field
    FROM records
),
typed AS (
    SELECT
        *,
        list_select(field, [2, 11, 12, 13]) AS id_texts,
        [try_cast(if(regexp_full_match(x, ' *-?\d+(\.\d+)? *'), trim(x), NULL) AS BIGINT) FOR x IN id_texts] AS ids
    FROM texts
)
SELECT
    line_id, ids[1] AS product_id,
    field[3] AS product_name, field[4] AS unit, field[5] AS product_type,
    field[6] AS brand_name, field[7] AS manufacturer_name,
    field[8] AS l0_category, field[9] AS l1_category, field[10] AS l2_category,
    ids[2] AS l0_category_id, ids[3] AS l1_category_id, ids[4] AS l2_category_id
FROM typed
WHERE list_count(ids) = list_count(id_texts)
