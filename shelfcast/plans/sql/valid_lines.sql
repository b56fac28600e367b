-- The margin percentage is rounded in whole numbers, because dividing decimals would give a double.
WITH scaled AS (
    SELECT
        *,
        unit_selling_price - total_weighted_landing_price AS margin,
        abs(margin::DECIMAL(30, 6) * 1000000)::HUGEINT AS millionths,
        nullif((unit_selling_price * 100)::HUGEINT, 0) AS cents
    FROM raw_sales
    WHERE date_ IS NOT NULL AND product_id IS NOT NULL
        AND procured_quantity > 0 AND unit_selling_price >= 0 AND total_weighted_landing_price >= 0
)
SELECT
    id,
    date_ AS sale_date,
    trim(city_name, ' ') AS city_name,
    order_id,
    cart_id,
    dim_customer_key AS customer_key,
    product_id,
    procured_quantity AS quantity,
    CAST(unit_selling_price AS DECIMAL(14, 4)) AS selling_price,
    CAST(total_discount_amount AS DECIMAL(14, 4)) AS discount_amount,
    CAST(round(total_weighted_landing_price, 4) AS DECIMAL(14, 4)) AS landing_cost,
    CAST(round(margin, 4) AS DECIMAL(14, 4)) AS gross_margin,
    try_cast((sign(margin) * ((2 * millionths + cents) // (2 * cents)))::BIGINT * 0.0001 AS DECIMAL(8, 4)) AS margin_pct
FROM scaled
