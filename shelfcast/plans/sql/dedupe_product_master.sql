WITH versions AS (
    SELECT * EXCLUDE (unnamed_0), max(unnamed_0) AS last_row, count(*) AS copies FROM cleaned_listings GROUP BY ALL
)
SELECT * EXCLUDE (last_row, copies), (sum(copies) OVER listed)::BIGINT AS master_rows, count(*) OVER listed > 1 AS conflicting
FROM versions
WINDOW listed AS (PARTITION BY product_id)
QUALIFY last_row = max(last_row) OVER listed
