WITH orders AS (
    SELECT
        order_id,
        min(nullif(phoneno, '')) AS subscriber,
        min(start_ts) AS began,
        bool_or(stage_no = 5 AND is_success) AS delivered,
        bool_or(NOT is_success) AS stumbled
    FROM order_records
    GROUP BY order_id
    HAVING subscriber IS NOT NULL AND began IS NOT NULL
)
SELECT
    failed.order_id,
    failed.subscriber AS phoneno,
    retry.order_id AS retry_order_id,
    epoch_ms(retry.began) - epoch_ms(failed.began) AS wait_ms
FROM (FROM orders WHERE stumbled AND NOT delivered) AS failed
ASOF LEFT JOIN (
    SELECT subscriber, began, min(order_id) AS order_id FROM orders WHERE delivered GROUP BY ALL
) AS retry ON failed.subscriber = retry.subscriber AND failed.began < retry.began
