WITH positions AS (FROM stored_offsets WHERE group_name = 'reports'),
entries AS (
    SELECT
        coalesce(msg_offset < next_offset, false) AS is_history,
        day,
        hour,
        province,
        unnest(['total_orders', 'success_orders', 'failed_orders', 'total_amount',
            'total_latency_ms']) AS measure,
        unnest([1, is_success::INTEGER, 1 - is_success::INTEGER, amount::DECIMAL(28, 2),
            latency_ms]) AS value
    FROM live_notifications
    LEFT JOIN positions ON topic_partition = topic || '-' || partition_no
    WHERE next_offset IS NOT NULL OR NOT EXISTS (FROM positions)
),
reports (report, by_hour, by_province, measures) AS (
    VALUES
        ('daily', false, false,
            ['total_orders', 'success_orders', 'total_amount', 'total_latency_ms']),
        ('hourly', true, false,
            ['total_orders', 'success_orders', 'total_amount', 'total_latency_ms']),
        ('failures', true, true, ['failed_orders']),
        ('orders', false, true, ['total_orders', 'success_orders']),
        ('amounts', true, true, ['success_orders', 'total_amount'])
)
SELECT
    report,
    if(by_hour, hour, day) AS bucket,
    if(by_province, province, '*') AS province,
    measure,
    sum(if(is_history, value, 0))::DOUBLE AS history_value,
    sum(value)::DOUBLE AS final_value
FROM entries JOIN (SELECT *, unnest(measures) AS measure FROM reports) USING (measure)
GROUP BY ALL
