WITH paths AS (
    SELECT
        order_id,
        string_agg(
            stage_no || if(is_success, '+', '-'), ' ' ORDER BY logged_at, stage_no, is_success
        ) AS path
    FROM (SELECT DISTINCT order_id, logged_at, stage_no, is_success FROM order_records)
    WHERE logged_at IS NOT NULL
    GROUP BY order_id
)
SELECT
    path,
    count(*) AS order_count,
    count(*) / sum(count(*)) OVER () AS order_share,
    min(order_id) AS example_order_id
FROM paths
GROUP BY path
