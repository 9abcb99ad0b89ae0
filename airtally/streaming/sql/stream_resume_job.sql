WITH positions AS (FROM stored_offsets WHERE group_name = 'reports')
SELECT
    hour,
    count(*) AS total_orders,
    count(*) FILTER (is_success) AS success_orders,
    sum(amount)::DOUBLE AS total_amount,
    sum(latency_ms)::BIGINT AS total_latency_ms
FROM live_notifications
LEFT JOIN positions ON topic_partition = topic || '-' || partition_no
WHERE msg_offset >= next_offset OR NOT EXISTS (FROM positions)
GROUP BY ALL
