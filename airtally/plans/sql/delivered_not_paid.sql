SELECT DISTINCT ON (order_id)
    order_id,
    phoneno,
    province,
    fee::DOUBLE AS delivered_amount,
    CASE
        WHEN order_id IN (SELECT order_id FROM order_records WHERE stage_no = 3)
            THEN 'payment_failed'
        ELSE 'payment_missing'
    END AS reason
FROM order_records
WHERE stage_no = 5 AND is_success
    AND order_id NOT IN (SELECT order_id FROM order_records WHERE stage_no = 3 AND is_success)
ORDER BY record_id
