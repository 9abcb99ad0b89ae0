SELECT 'topup-log' AS topic, NULL::VARCHAR AS msg_key, line_text AS msg_value FROM log_lines
