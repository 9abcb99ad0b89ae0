SELECT
    stage,
    result_code,
    sum(times)::BIGINT AS failures,
    sum(times) / sum(sum(times)) OVER (PARTITION BY stage) AS stage_share,
    first(retmsg ORDER BY times DESC, retmsg) FILTER (retmsg IS NOT NULL) AS top_message
FROM (
    SELECT stage, coalesce(bussinessrst, '') AS result_code, retmsg, count(*) AS times
    FROM records
    WHERE stage_no > 0 AND NOT is_success
    GROUP BY ALL
)
GROUP BY stage, result_code
