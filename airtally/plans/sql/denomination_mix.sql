SELECT
    province,
    fee AS amount,
    count(*) AS topups,
    count(*) / sum(count(*)) OVER whole AS province_share,
    sum(count(*)) OVER (whole ORDER BY fee) / sum(count(*)) OVER whole AS cumulative_share
FROM topups
GROUP BY province, fee
WINDOW whole AS (PARTITION BY province)
