SELECT
    phoneno,
    count(*) AS topups,
    sum(amount)::DOUBLE AS total_amount,
    min(start_ts) AS first_start,
    max(start_ts) AS last_start,
    count(DISTINCT day)::INTEGER AS active_days,
    rank() OVER (ORDER BY sum(amount) DESC) AS spend_rank
FROM topups
WHERE phoneno <> ''
GROUP BY phoneno
