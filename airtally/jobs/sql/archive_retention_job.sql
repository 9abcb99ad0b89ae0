SELECT
    stage,
    coalesce(day, 'unknown') AS day,
    province,
    count(*) FILTER (loaded_at < '2024-03-02') AS expired_records,
    count(*) FILTER (loaded_at >= '2024-03-02') AS kept_records,
    count(*) FILTER (is_success) AS successes,
    coalesce(sum(amount), 0)::DOUBLE AS success_amount
FROM records
GROUP BY ALL
