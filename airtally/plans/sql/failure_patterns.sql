WITH results AS (FROM records WHERE stage_no = 5),
matches AS (
    SELECT
        if(mask & 1 > 0, nullif(provincecode, ''), '') AS province_code,
        if(mask & 2 > 0, nullif(channelcode, ''), '') AS channel_code,
        if(mask & 4 > 0, nullif(gateway_id, ''), '') AS gateway_id,
        if(mask & 8 > 0, nullif(serverip, ''), '') AS server_ip,
        is_success
    FROM (SELECT *, unnest(range(1, 16)) AS mask FROM results)
)
SELECT
    province_code,
    channel_code,
    gateway_id,
    server_ip,
    count(*) AS records,
    count(*) FILTER (NOT is_success) AS failures,
    avg((NOT is_success)::INTEGER) / (SELECT avg((NOT is_success)::INTEGER) FROM results) AS lift
FROM matches
WHERE province_code || channel_code || gateway_id || server_ip IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING failures > 0 AND 100 * failures >= (SELECT count(*) FROM results WHERE NOT is_success)
