WITH cells AS (
    SELECT
        feature, round(cell, 9) AS value,
        if(split = 'train', value, NULL) AS train, if(split = 'test', value, NULL) AS test
    FROM (SELECT split, COLUMNS(* EXCLUDE (sale_date, total_quantity, log_quantity, split))::DOUBLE FROM model_input_split)
    UNPIVOT (cell FOR feature IN (COLUMNS(* EXCLUDE (split))))
),
compared AS (
    SELECT
        *,
        count(train) OVER so_far / count(train) OVER own - count(test) OVER so_far / count(test) OVER own AS gap,
        test NOT BETWEEN min(train) OVER own AND max(train) OVER own AS outside
    FROM cells
    WINDOW own AS (PARTITION BY feature), so_far AS (own ORDER BY value)
)
SELECT
    feature, favg(train) AS train_mean, favg(test) AS test_mean,
    max(abs(gap)) AS ks_distance, avg(outside::INTEGER) AS outside_share
FROM compared
GROUP BY feature
HAVING count(train) > 0 AND count(test) > 0
