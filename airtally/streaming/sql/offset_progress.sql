SELECT
    topic,
    partition_no,
    topic || '-' || partition_no AS topic_partition,
    min(msg_offset) AS from_offset,
    max(msg_offset) + 1 AS next_offset,
    count(*) AS message_count,
    next_offset - from_offset - message_count AS skipped_offsets
FROM topic_messages
GROUP BY topic, partition_no
