SELECT
    hour,
    province,
    count(*) AS total_orders,
    count(*) FILTER (is_success) AS success_orders,
    sum(amount)::DOUBLE AS total_amount,
    count(*) FILTER (NOT is_success) AS failed_orders
FROM notifications
GROUP BY ALL
