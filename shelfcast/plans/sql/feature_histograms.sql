WITH cells AS (
    UNPIVOT (SELECT total_quantity::DOUBLE AS total_quantity, demand_cov FROM ml_features)
    ON COLUMNS(*) INTO NAME feature VALUE value
),
bins AS (
    SELECT
        feature,
        if(min(value) = max(value), min(value) - 0.5, min(value)) AS low,
        if(min(value) = max(value), 1, max(value) - min(value)) AS width,
        unnest(range(100))::INTEGER AS bin
    FROM cells
    GROUP BY feature
)
SELECT
    feature,
    bin,
    low + bin * width / 100 AS lower_edge,
    low + (bin + 1) * width / 100 AS upper_edge,
    count(*) FILTER (least(floor((value - low) * 100 / width), 99) = bin) AS row_count
FROM bins
JOIN cells USING (feature)
GROUP BY ALL
