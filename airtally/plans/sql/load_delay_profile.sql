SELECT stage, days_late, count(*) AS records, max(place) AS loaded_share
FROM (
    SELECT
        stage,
        (loaded_at::DATE - start_ts::DATE)::INTEGER AS days_late,
        cume_dist() OVER (PARTITION BY stage ORDER BY days_late) AS place
    FROM records
    WHERE start_ts IS NOT NULL
)
GROUP BY ALL
