WITH siblings AS (
    SELECT
        orderid,
        if(count(DISTINCT start_ts) = 1, any_value(start_ts), NULL) AS only_start,
        if(count(DISTINCT fee) = 1, any_value(fee), NULL) AS only_fee
    FROM lines
    WHERE stage_no > 0 AND orderid <> ''
    GROUP BY orderid
)
SELECT *, start_ts IS NOT NULL AND end_ts IS NOT NULL AND amount IS NOT NULL AS is_recovered
FROM (
    SELECT
        file_name,
        line_no,
        stage,
        coalesce(start_ts, only_start) AS start_ts,
        coalesce(end_ts, logged_at) AS end_ts,
        coalesce(amount, only_fee)::DOUBLE AS amount
    FROM lines LEFT JOIN siblings USING (orderid)
    WHERE stage_no IN (4, 5) AND defect IS NOT NULL
)
