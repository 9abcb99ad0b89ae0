WITH RECURSIVE links (a, b) AS (
    FROM payment_edges UNION SELECT payphoneno, phoneno FROM payment_edges
),
labels (phoneno, group_id) USING KEY (phoneno) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(labels.group_id)
    FROM labels
    JOIN links ON a = labels.phoneno
    JOIN recurring.labels AS known ON known.phoneno = b AND labels.group_id < known.group_id
    GROUP BY b
)
SELECT phoneno, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
