SELECT
    hour,
    count(*) AS total_orders,
    count(*) FILTER (is_success) AS success_orders,
    sum(amount)::DOUBLE AS total_amount,
    count(*) FILTER (sent_at >= hour_end) AS late_orders,
    count(*) FILTER (sent_at >= hour_end + INTERVAL 48 HOURS) AS very_late_orders,
    max(epoch_ms(date_trunc('millisecond', sent_at)) - epoch_ms(start_ts)) AS max_delay_ms
FROM (SELECT *, date_trunc('hour', start_ts) + INTERVAL 1 HOUR AS hour_end FROM live_notifications)
GROUP BY ALL
