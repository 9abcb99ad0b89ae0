WITH standings AS (
    SELECT *, coalesce(msg_offset >= next_offset, true) AS unread
    FROM (
        SELECT
            *,
            topic || '-' || partition_no AS topic_partition,
            unnest((SELECT list(DISTINCT group_name) FROM stored_offsets)) AS group_name
        FROM topic_messages
    )
    LEFT JOIN stored_offsets USING (group_name, topic_partition)
)
SELECT
    group_name,
    topic,
    partition_no,
    next_offset,
    count(*) FILTER (unread) AS unread_messages,
    min(sent_at) FILTER (unread) AS oldest_unread_at,
    CASE
        WHEN next_offset IS NULL THEN 'untracked'
        WHEN next_offset < min(msg_offset) THEN 'before_oldest'
        WHEN next_offset > max(msg_offset) + 1 THEN 'past_newest'
        ELSE 'ok'
    END AS status
FROM standings
GROUP BY 1, 2, 3, 4
