SELECT
    left(receivenotifytime, 8) AS pay_day,
    coalesce(gateway_id, '') AS gateway_id,
    coalesce(rateoperateid, '') AS promotion,
    count(*) AS payments,
    sum(fee)::DOUBLE AS face_amount,
    sum(payable)::DOUBLE AS collected_amount,
    (sum(fee) - sum(payable))::DOUBLE AS discount_amount
FROM (
    SELECT DISTINCT ON (order_id) *
    FROM order_records
    WHERE stage_no = 3 AND is_success
        AND end_ts IS NOT NULL AND fee IS NOT NULL AND payable IS NOT NULL
    ORDER BY record_id
)
GROUP BY ALL
