SELECT
    topic, partition_no, msg_offset, day, hour, province, is_success,
    amount::DOUBLE AS amount, latency_ms
FROM live_notifications
