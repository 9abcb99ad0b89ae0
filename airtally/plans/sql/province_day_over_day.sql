WITH daily AS (
    SELECT day, start_ts::DATE AS date, province, sum(amount) AS money
    FROM notifications
    GROUP BY ALL
)
SELECT
    today.day,
    today.province,
    today.money::DOUBLE AS total_amount,
    yesterday.money::DOUBLE AS day_before_amount,
    last_week.money::DOUBLE AS week_before_amount,
    today.money / nullif(yesterday.money, 0) AS day_ratio,
    today.money / nullif(sum(today.money) OVER (PARTITION BY today.day), 0) AS network_share
FROM daily AS today
LEFT JOIN daily AS yesterday
    ON yesterday.province = today.province AND yesterday.date = today.date - 1
LEFT JOIN daily AS last_week
    ON last_week.province = today.province AND last_week.date = today.date - 7
