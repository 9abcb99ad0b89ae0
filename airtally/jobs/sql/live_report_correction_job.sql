SELECT
    hour,
    province,
    sum(change)::BIGINT AS orders_change,
    sum(change * is_success::INTEGER)::BIGINT AS success_change,
    sum(change * amount::DECIMAL(28, 2))::DOUBLE AS amount_change,
    sum(change * latency_ms)::BIGINT AS latency_change_ms,
    count(*) FILTER (change >= 0) AS total_orders,
    count(*) FILTER (change >= 0 AND is_success) AS success_orders,
    sum(if(change >= 0, amount, 0))::DOUBLE AS total_amount,
    sum(if(change >= 0, latency_ms, 0))::BIGINT AS total_latency_ms
FROM (
    SELECT *, CASE WHEN source = 'files' THEN 1 WHEN topic = 'topup-log' THEN -1 ELSE 0 END AS change
    FROM typed
    WHERE source <> 'archive' AND stage_no = 5 AND defect IS NULL
)
GROUP BY hour, province
HAVING orders_change <> 0 OR success_change <> 0 OR amount_change <> 0 OR latency_change_ms <> 0
