SELECT
    order_id,
    min(start_ts) AS start_ts,
    min(logged_at) FILTER (stage_no = 1) AS created_at,
    min(logged_at) FILTER (stage_no = 2) AS pay_requested_at,
    min(logged_at) FILTER (stage_no = 3) AS pay_notified_at,
    min(logged_at) FILTER (stage_no = 4) AS requested_at,
    min(logged_at) FILTER (stage_no = 5) AS notified_at,
    max(stage_no) AS last_stage,
    min(stage_no) FILTER (NOT is_success) AS first_failed_stage,
    bool_or(stage_no = 5 AND is_success) AS is_delivered
FROM order_records
GROUP BY order_id
