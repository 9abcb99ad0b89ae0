SELECT
    hour,
    coalesce(serverip, '') AS server_ip,
    count(*) AS records,
    count(*) FILTER (logged_at < start_ts) AS early_records,
    max(epoch_ms(start_ts) - epoch_ms(logged_at)) AS max_lead_ms
FROM records
WHERE start_ts IS NOT NULL AND logged_at IS NOT NULL
GROUP BY ALL
HAVING early_records > 0
