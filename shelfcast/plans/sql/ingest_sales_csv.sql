WITH records AS (
    SELECT line_id, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM sales_csv
    WHERE NOT starts_with(line, 'id,') AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){13}')
),
texts AS (
    SELECT line_id, [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '') FOR x IN fields] AS field
    FROM records
),
numbers AS (
    SELECT *, [if(regexp_full_match(x, ' *-?\d+(\.\d+)? *'), trim(x), NULL) FOR x IN field] AS number
    FROM texts
),
typed AS (
    SELECT
        line_id,
        try_cast(number[1] AS BIGINT) AS id,
        try_cast(number[2] AS BIGINT) AS unnamed_0_1,
        try_cast(number[3] AS BIGINT) AS unnamed_0,
        try_cast(if(regexp_full_match(field[4], ' *\d{4}-\d\d-\d\d *'), field[4], NULL) AS DATE) AS date_,
        field[5] AS city_name,
        try_cast(number[6] AS BIGINT) AS order_id,
        try_cast(number[7] AS BIGINT) AS cart_id,
        try_cast(number[8] AS BIGINT) AS dim_customer_key,
        try_cast(number[9] AS INTEGER) AS procured_quantity,
        try_cast(number[10] AS DECIMAL(10, 2)) AS unit_selling_price,
        try_cast(number[11] AS DECIMAL(10, 2)) AS total_discount_amount,
        try_cast(number[12] AS BIGINT) AS product_id,
        try_cast(number[13] AS DECIMAL(14, 6)) AS total_weighted_landing_price,
        list_count(field) AS filled
    FROM numbers
)
SELECT * EXCLUDE (filled)
FROM typed
WHERE filled = list_count([UNPACK(COLUMNS(* EXCLUDE (line_id, filled))::VARCHAR)])
