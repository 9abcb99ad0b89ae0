SELECT
    orderid AS order_id,
    min(sent_at) FILTER (stage_no = 3 AND is_success) AS paid_at,
    min(sent_at) FILTER (stage_no = 5) AS answered_at
FROM messages
WHERE orderid <> ''
GROUP BY orderid
HAVING paid_at + INTERVAL 30 MINUTES < (SELECT max(sent_at) FROM topic_messages)
    AND (answered_at IS NULL OR answered_at > paid_at + INTERVAL 30 MINUTES)
