WITH marked AS (
    SELECT
        *,
        start_ts > lag(start_ts) OVER (PARTITION BY phoneno ORDER BY start_ts)
            + INTERVAL 30 MINUTES AS opens
    FROM live_notifications
    WHERE phoneno <> ''
)
SELECT
    phoneno,
    min(start_ts) AS session_start,
    max(start_ts) AS session_end,
    count(*) AS total_orders,
    count(*) FILTER (is_success) AS success_orders,
    sum(amount)::DOUBLE AS total_amount
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY phoneno ORDER BY start_ts) AS session_no
    FROM marked
)
GROUP BY phoneno, session_no
