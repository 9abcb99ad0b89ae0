SELECT
    if(grouping(minute) = 0, 'minute', 'daily') AS report,
    coalesce(minute, day) AS bucket,
    province,
    count(*) AS total_orders,
    count(*) FILTER (is_success) AS success_orders,
    if(grouping(minute) = 0, sum(amount)::DOUBLE, NULL) AS total_amount
FROM lines
WHERE stage_no = 4 AND defect IS NULL
GROUP BY GROUPING SETS ((day, province), (minute, province))
