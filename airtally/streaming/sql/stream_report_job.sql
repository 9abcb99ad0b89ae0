WITH totals AS (
    SELECT
        coalesce(hour, day) AS bucket,
        coalesce(province, '*') AS province,
        grouping(province) = 1 AS is_network,
        count(*) AS total_orders,
        count(*) FILTER (is_success) AS success_orders,
        count(*) FILTER (NOT is_success) AS failed_orders,
        sum(amount)::DOUBLE AS total_amount,
        sum(latency_ms)::BIGINT AS total_latency_ms
    FROM live_notifications
    GROUP BY day, CUBE (hour, live_notifications.province)
)
SELECT
    report, bucket, province,
    total_orders, success_orders, failed_orders, total_amount, total_latency_ms
FROM (
    SELECT if(len(bucket) = 8, 'daily', 'hourly') AS report, * EXCLUDE (failed_orders)
    FROM totals WHERE is_network
    UNION ALL BY NAME
    SELECT 'failures' AS report, bucket, province, failed_orders
    FROM totals WHERE NOT is_network AND len(bucket) = 10
    UNION ALL BY NAME
    SELECT 'orders' AS report, bucket, province, total_orders, success_orders
    FROM totals WHERE NOT is_network AND len(bucket) = 8
    UNION ALL BY NAME
    SELECT 'amounts' AS report, bucket, province, success_orders, total_amount
    FROM totals WHERE NOT is_network AND len(bucket) = 10
)
