SELECT
    day,
    row_number() OVER (PARTITION BY day ORDER BY failed_orders DESC, province)::INTEGER AS rank,
    province,
    failed_orders,
    total_orders
FROM (
    SELECT
        day,
        province,
        count(*) FILTER (NOT is_success) AS failed_orders,
        count(*) AS total_orders
    FROM requests
    GROUP BY ALL
)
WHERE failed_orders > 0
QUALIFY rank <= 3
