WITH orders AS (
    SELECT clientip, min(start_ts) AS began
    FROM order_records
    WHERE stage_no = 1 AND clientip <> '' AND start_ts IS NOT NULL
    GROUP BY clientip, order_id
)
SELECT
    clientip AS client_ip,
    strftime(began, '%Y%m%d') AS day,
    max(velocity) AS peak_velocity,
    first(began ORDER BY velocity DESC, began) AS peak_at,
    count(*) AS flagged_orders
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY clientip ORDER BY epoch_ms(began) RANGE 599999 PRECEDING)
            AS velocity
    FROM orders
)
WHERE velocity >= 5
GROUP BY 1, 2
