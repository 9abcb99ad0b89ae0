SELECT
    orderid AS order_id,
    count(*) AS deliveries,
    min(end_ts) AS first_delivered_at,
    max(end_ts) AS last_delivered_at,
    list_sum(list(fee ORDER BY end_ts)[2:])::DOUBLE AS excess_amount
FROM (SELECT orderid, end_ts, max(fee) AS fee FROM topups WHERE orderid <> '' GROUP BY ALL)
GROUP BY orderid
HAVING count(*) >= 2
