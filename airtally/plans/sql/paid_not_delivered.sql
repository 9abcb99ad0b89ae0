SELECT DISTINCT ON (order_id)
    order_id,
    phoneno,
    payable::DOUBLE AS paid_amount,
    CASE
        WHEN order_id IN (SELECT order_id FROM order_records WHERE stage_no = 5)
            THEN 'delivery_failed'
        WHEN order_id IN (SELECT order_id FROM order_records WHERE stage_no = 4 AND is_success)
            THEN 'no_answer'
        WHEN order_id IN (SELECT order_id FROM order_records WHERE stage_no = 4)
            THEN 'request_failed'
        ELSE 'not_requested'
    END AS reason
FROM order_records
WHERE stage_no = 3 AND is_success
    AND order_id NOT IN (SELECT order_id FROM order_records WHERE stage_no = 5 AND is_success)
ORDER BY record_id
