SELECT
    period_start,
    province,
    count(*) AS total_orders,
    count(*) FILTER (NOT is_success) AS failed_orders
FROM (
    SELECT
        *,
        time_bucket(INTERVAL 15 MINUTES, start_ts) - to_minutes(unnest([0, 15, 30, 45]))
            AS period_start
    FROM live_notifications
)
GROUP BY ALL
HAVING failed_orders >= 2 AND 2 * failed_orders >= total_orders
