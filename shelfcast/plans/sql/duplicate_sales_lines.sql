SELECT first_id, last_id, copies, date_, order_id, product_id, (copies - 1) * procured_quantity AS surplus_quantity
FROM (
    SELECT * EXCLUDE (id, unnamed_0_1, unnamed_0), min(id) AS first_id, max(id) AS last_id, count(*) AS copies
    FROM raw_sales
    GROUP BY ALL
)
WHERE copies > 1
