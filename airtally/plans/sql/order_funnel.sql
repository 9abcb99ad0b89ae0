WITH orders AS (
    SELECT
        min(day) AS day,
        list(stage_no) AS seen,
        coalesce(list(stage_no) FILTER (is_success), []) AS won
    FROM order_records
    GROUP BY order_id
)
SELECT
    day,
    stage_no,
    count(*) FILTER (list_contains(seen, stage_no)) AS reached,
    count(*) FILTER (list_contains(won, stage_no)) AS succeeded,
    count(*) FILTER (list_has_all(won, generate_series(1, stage_no))) AS passed,
    passed / count(*) AS conversion
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS stage_no FROM orders WHERE day IS NOT NULL)
GROUP BY day, stage_no
