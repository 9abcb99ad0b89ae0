SELECT
    line_text,
    coalesce(in_files, 0) AS file_count,
    coalesce(in_topic, 0) AS topic_count,
    CASE
        WHEN topic_count < file_count THEN 'lost'
        WHEN file_count = 0 THEN 'foreign'
        ELSE 'repeated'
    END AS status
FROM (SELECT line_text, count(*) AS in_files FROM log_lines GROUP BY 1)
FULL JOIN (
    SELECT msg_value AS line_text, count(*) AS in_topic
    FROM topic_messages
    WHERE topic = 'topup-log' AND msg_value IS NOT NULL
    GROUP BY 1
) USING (line_text)
WHERE in_files IS DISTINCT FROM in_topic
