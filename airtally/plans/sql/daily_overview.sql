SELECT
    day,
    count(*) AS total_orders,
    count(*) FILTER (is_success) AS success_orders,
    sum(amount)::DOUBLE AS total_amount,
    sum(latency_ms)::BIGINT AS total_latency_ms,
    success_orders / total_orders AS success_rate,
    total_latency_ms / nullif(success_orders, 0) AS avg_latency_ms
FROM notifications
GROUP BY day
