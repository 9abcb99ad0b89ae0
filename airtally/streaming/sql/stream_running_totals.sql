SELECT
    counter_key,
    name || if(len(counter_key) = 10, '_hour2', '') AS field_name,
    field_value,
    172800::BIGINT AS ttl_seconds
FROM (
    SELECT
        counter_key,
        count(*)::DOUBLE AS totalOrder,
        (count(*) FILTER (is_success))::DOUBLE AS totalSuccessOrder,
        sum(amount)::DOUBLE AS totalMoney,
        sum(latency_ms)::DOUBLE AS totalMillisTime
    FROM (SELECT *, unnest([day, hour]) AS counter_key FROM live_notifications)
    GROUP BY counter_key
)
UNPIVOT (field_value FOR name IN (totalOrder, totalSuccessOrder, totalMoney, totalMillisTime))
