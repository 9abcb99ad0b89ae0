SELECT
    record_id, stage, day, hour, minute, start_ts, end_ts, province, is_success,
    amount::DOUBLE AS amount, latency_ms
FROM (FROM requests UNION ALL FROM notifications)
