WITH creations AS (
    SELECT
        clientip,
        phoneno,
        start_ts,
        start_ts > lag(start_ts) OVER (PARTITION BY clientip ORDER BY start_ts)
            + INTERVAL 30 MINUTES AS opens
    FROM records
    WHERE stage_no = 1 AND clientip <> '' AND start_ts IS NOT NULL
)
SELECT
    clientip AS client_ip,
    min(start_ts) AS session_start,
    max(start_ts) AS session_end,
    count(*) AS records,
    count(DISTINCT nullif(phoneno, '')) AS subscribers
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY clientip ORDER BY start_ts) AS session_no
    FROM creations
)
GROUP BY clientip, session_no
