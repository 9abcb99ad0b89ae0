SELECT
    hour,
    province,
    count(*) AS total_orders,
    count(*) FILTER (is_success) AS success_orders,
    sum(amount)::DOUBLE AS total_amount
FROM requests
GROUP BY ALL
