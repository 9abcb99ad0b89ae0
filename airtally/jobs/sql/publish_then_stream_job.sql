SELECT
    day,
    province,
    count(*) AS total_orders,
    count(*) FILTER (is_success) AS success_orders,
    sum(amount)::DOUBLE AS total_amount,
    sum(latency_ms)::BIGINT AS total_latency_ms
FROM lines
WHERE stage_no = 5 AND defect IS NULL
GROUP BY ALL
