SELECT
    day,
    province,
    len(sorted) AS success_orders,
    sorted[(50 * len(sorted) + 99) // 100] AS p50_ms,
    sorted[(95 * len(sorted) + 99) // 100] AS p95_ms,
    sorted[(99 * len(sorted) + 99) // 100] AS p99_ms,
    sorted[-1] AS max_ms
FROM (SELECT day, province, list(latency_ms ORDER BY latency_ms) AS sorted FROM topups GROUP BY ALL)
