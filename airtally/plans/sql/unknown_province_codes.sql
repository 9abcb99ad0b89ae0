SELECT
    coalesce(provincecode, '') AS province_code,
    count(*) AS records,
    count(DISTINCT nullif(orderid, '')) AS distinct_orders,
    min(day) AS first_day,
    max(day) AS last_day,
    count(*) / (SELECT count(*) FROM recharge_records) AS record_share
FROM records
WHERE province = ''
GROUP BY 1
