SELECT
    hour,
    province,
    count(*) FILTER (is_success) AS success_orders,
    sum(amount)::DOUBLE AS total_amount
FROM notifications
GROUP BY ALL
