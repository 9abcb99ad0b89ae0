SELECT DISTINCT ON (order_id) order_id, record_id, stage, is_success, logged_at
FROM order_records
ORDER BY stage_no DESC, logged_at DESC NULLS LAST, record_id DESC
