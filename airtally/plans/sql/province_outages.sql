WITH bad AS (
    SELECT
        *,
        lag(hour_start) OVER (PARTITION BY province ORDER BY hour)
            IS DISTINCT FROM hour_start - INTERVAL 1 HOUR AS opens
    FROM province_hours
    WHERE failed_orders >= 2 AND 2 * failed_orders >= total_orders
)
SELECT
    province,
    min(hour) AS first_hour,
    max(hour) AS last_hour,
    count(*)::INTEGER AS hour_count,
    sum(total_orders)::BIGINT AS total_orders,
    sum(failed_orders)::BIGINT AS failed_orders
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY province ORDER BY hour) AS outage
    FROM bad
)
GROUP BY province, outage
