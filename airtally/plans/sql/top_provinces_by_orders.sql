SELECT
    day,
    row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, province)::INTEGER AS rank,
    province,
    count(*) AS total_orders,
    count(*) FILTER (is_success) / count(*) AS success_rate
FROM notifications
GROUP BY day, province
QUALIFY rank <= 10
