SELECT
    stage,
    coalesce(day, 'unknown') AS day,
    count(*) AS records,
    count(*) FILTER (is_success) AS successes,
    count(DISTINCT nullif(orderid, '')) AS distinct_orders
FROM lines
WHERE readable
GROUP BY ALL
