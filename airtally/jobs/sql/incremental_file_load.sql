SELECT
    file_name,
    count(*) AS total_lines,
    count(*) FILTER (readable) AS loaded_records,
    count(*) FILTER (NOT readable) AS unreadable_lines,
    min(logged_at) AS first_logged,
    max(logged_at) AS last_logged
FROM lines
GROUP BY file_name
