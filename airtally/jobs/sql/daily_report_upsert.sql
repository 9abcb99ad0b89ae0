SELECT
    day,
    province,
    count(*) AS total_orders,
    count(*) FILTER (is_success) AS success_orders,
    sum(amount)::DOUBLE AS total_amount,
    max(loaded_at) AS last_loaded_at
FROM requests
GROUP BY ALL
