SELECT topic, partition_no, msg_offset, defect AS reason, text AS msg_value
FROM messages
WHERE NOT readable OR (stage_no = 5 AND defect IS NOT NULL)
