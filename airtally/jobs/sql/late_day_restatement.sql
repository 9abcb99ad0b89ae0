SELECT
    day,
    province,
    count(*) FILTER (NOT late) AS closed_orders,
    coalesce(sum(amount) FILTER (NOT late), 0)::DOUBLE AS closed_amount,
    count(*) AS final_orders,
    sum(amount)::DOUBLE AS final_amount
FROM (SELECT *, loaded_at::DATE > start_ts::DATE AS late FROM notifications)
GROUP BY day, province
HAVING bool_or(late)
