SELECT
    day,
    count(*) AS total_orders,
    count(*) FILTER (is_success) AS success_orders,
    sum(amount)::DOUBLE AS total_amount,
    sum(latency_ms)::BIGINT AS total_latency_ms
FROM (
    SELECT DISTINCT ON (orderid, requestid, receivenotifytime, bussinessrst, chargefee) *
    FROM live_notifications
)
GROUP BY ALL
