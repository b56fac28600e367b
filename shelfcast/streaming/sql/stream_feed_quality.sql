SELECT
    received_at::DATE AS received_date,
    hour(received_at)::INTEGER AS received_hour,
    sum(copies)::BIGINT AS deliveries,
    count(*) AS changes,
    sum(copies - 1)::BIGINT AS redeliveries,
    count(*) FILTER (id IS NULL) AS missing_id_changes,
    count(*) FILTER (received_at::DATE - date_ > 1) AS late_changes,
    count(*) - count(*) FILTER (
        date_ IS NOT NULL AND product_id IS NOT NULL
        AND procured_quantity > 0 AND unit_selling_price >= 0 AND total_weighted_landing_price >= 0
    ) AS invalid_changes
FROM (SELECT *, count(*) AS copies FROM sales_feed GROUP BY ALL)
GROUP BY ALL
