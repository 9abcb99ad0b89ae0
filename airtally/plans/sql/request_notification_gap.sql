SELECT
    day,
    province,
    count(*) FILTER (stage_no = 4 AND is_success) AS accepted_requests,
    coalesce(sum(amount) FILTER (stage_no = 4), 0)::DOUBLE AS requested_amount,
    count(*) FILTER (stage_no = 5) AS notifications,
    coalesce(sum(amount) FILTER (stage_no = 5), 0)::DOUBLE AS delivered_amount,
    accepted_requests - notifications AS order_gap
FROM (FROM requests UNION ALL FROM notifications)
GROUP BY day, province
