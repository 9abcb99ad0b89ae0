SELECT
    hour,
    count(*) AS total_orders,
    count(*) FILTER (is_success) AS success_orders,
    success_orders / total_orders AS success_rate
FROM notifications
GROUP BY hour
