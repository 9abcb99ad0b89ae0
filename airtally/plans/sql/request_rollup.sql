SELECT
    CASE grouping(day, hour, minute)
        WHEN 0 THEN 'minute' WHEN 1 THEN 'hour' WHEN 3 THEN 'day' ELSE 'all'
    END AS grain,
    coalesce(minute, hour, day, '') AS bucket,
    grouping(province) = 1 AS is_network,
    coalesce(province, '*') AS province,
    count(*) AS total_orders,
    count(*) FILTER (is_success) AS success_orders,
    sum(amount)::DOUBLE AS total_amount,
    sum(latency_ms)::BIGINT AS total_latency_ms
FROM requests
GROUP BY ROLLUP (day, hour, minute), ROLLUP (requests.province)
HAVING count(*) > 0
