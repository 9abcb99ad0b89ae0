SELECT
    (place - 1) // 500 AS batch_no,
    topic,
    partition_no,
    min(msg_offset) AS from_offset,
    max(msg_offset) + 1 AS until_offset,
    count(*) AS message_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) AS place
    FROM topic_messages
)
GROUP BY ALL
