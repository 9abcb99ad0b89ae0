WITH spans AS (SELECT hour, start_ts, end_ts FROM records WHERE stage_no = 5 AND end_ts > start_ts),
levels AS (
    SELECT hour, instant, sum(change) OVER (ORDER BY instant) AS level
    FROM (
        SELECT hour, start_ts AS instant, 1 AS change FROM spans
        UNION ALL
        SELECT NULL, end_ts, -1 FROM spans
    )
)
SELECT
    hour,
    count(*) AS started,
    max(level)::BIGINT AS peak_in_flight,
    first(instant ORDER BY level DESC, instant) AS peak_at
FROM levels
WHERE hour IS NOT NULL
GROUP BY hour
