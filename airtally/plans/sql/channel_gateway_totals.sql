SELECT
    ['both', 'channel', 'gateway', 'all'][grouping(channel, gateway) + 1] AS grain,
    coalesce(channel, '*') AS channel_code,
    coalesce(gateway, '*') AS gateway_id,
    count(*) AS total_orders,
    count(*) FILTER (is_success) AS success_orders,
    sum(amount)::DOUBLE AS total_amount,
    count(DISTINCT nullif(phoneno, '')) AS subscribers
FROM (
    SELECT *, coalesce(channelcode, '') AS channel, coalesce(gateway_id, '') AS gateway
    FROM notifications
)
GROUP BY CUBE (channel, gateway)
HAVING count(*) > 0
