SELECT
    request.orderid AS order_id,
    request.sent_at AS request_sent_at,
    answer.sent_at AS notification_sent_at,
    answer.is_success,
    epoch_ms(answer.end_ts) - epoch_ms(request.end_ts) AS response_ms
FROM (FROM messages WHERE stage_no = 4 AND is_success AND orderid <> '') AS request
JOIN (FROM messages WHERE stage_no = 5) AS answer
    ON answer.orderid = request.orderid
    AND answer.sent_at >= request.sent_at - INTERVAL 30 MINUTES
    AND answer.sent_at <= request.sent_at + INTERVAL 30 MINUTES
