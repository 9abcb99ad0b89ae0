WITH calendar AS (
    SELECT day, strftime(midnight + to_minutes(unnest(range(1440))), '%Y%m%d%H%M') AS minute
    FROM (SELECT DISTINCT day, date_trunc('day', start_ts) AS midnight FROM notifications)
),
minutes AS (
    SELECT day, minute, count(start_ts) AS orders, coalesce(sum(amount), 0) AS money
    FROM calendar LEFT JOIN notifications USING (day, minute)
    GROUP BY ALL
)
SELECT
    minute,
    orders AS total_orders,
    money::DOUBLE AS total_amount,
    (sum(orders) OVER so_far)::BIGINT AS running_orders,
    (sum(money) OVER so_far)::DOUBLE AS running_amount
FROM minutes
WINDOW so_far AS (PARTITION BY day ORDER BY minute)
