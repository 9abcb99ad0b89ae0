SELECT
    order_id,
    ordered::DOUBLE AS ordered_amount,
    delivered::DOUBLE AS delivered_amount,
    (delivered::DECIMAL(38, 2) - ordered)::DOUBLE AS difference
FROM (
    SELECT
        order_id,
        max(fee) FILTER (stage_no = 3) AS ordered,
        max(fee) FILTER (stage_no = 5) AS delivered
    FROM order_records
    WHERE is_success
    GROUP BY order_id
)
WHERE ordered <> delivered
