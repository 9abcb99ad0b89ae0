SELECT
    day,
    province,
    count(*) AS total_orders,
    count(*) FILTER (is_success) AS success_orders
FROM notifications
GROUP BY ALL
