SELECT
    day,
    row_number() OVER (PARTITION BY day ORDER BY latency_ms DESC, record_id)::INTEGER AS rank,
    record_id,
    orderid AS order_id,
    province,
    latency_ms
FROM (SELECT DISTINCT ON (record_id) * FROM topups)
QUALIFY rank <= 20
