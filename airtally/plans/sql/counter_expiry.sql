WITH writes AS (
    SELECT
        *,
        sent_at > lag(sent_at) OVER (PARTITION BY counter_key ORDER BY sent_at)
            + INTERVAL 48 HOURS AS restarts
    FROM (SELECT *, unnest([day, hour]) AS counter_key FROM live_notifications)
)
SELECT
    counter_key,
    min(sent_at) AS first_write,
    max(sent_at) + INTERVAL 48 HOURS AS expires_at,
    expires_at >= (SELECT max(sent_at) FROM topic_messages) AS is_live,
    count(*) AS total_orders,
    count(*) FILTER (is_success) AS success_orders,
    sum(amount)::DOUBLE AS total_amount,
    sum(latency_ms)::BIGINT AS total_latency_ms
FROM (
    SELECT *, count(*) FILTER (restarts) OVER (PARTITION BY counter_key ORDER BY sent_at) AS life
    FROM writes
)
GROUP BY counter_key, life
