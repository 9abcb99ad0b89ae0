SELECT
    left(startreqtime, 10) AS call_hour,
    coalesce(serverip, '') AS server_ip,
    count(*) AS calls,
    count(*) FILTER (interfacrst IS DISTINCT FROM '0000') AS interface_errors,
    count(*) FILTER (interfacrst = '0000' AND NOT is_success) AS business_errors,
    avg(epoch_ms(end_ts) - epoch_ms(called_at)) AS avg_call_ms,
    max(epoch_ms(end_ts) - epoch_ms(called_at)) AS max_call_ms
FROM records
WHERE stage_no = 4 AND called_at IS NOT NULL AND end_ts IS NOT NULL
GROUP BY ALL
