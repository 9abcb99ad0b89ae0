WITH reached AS (
    SELECT order_id, stage_no, min(logged_at) AS reached_at
    FROM order_records
    WHERE logged_at IS NOT NULL
    GROUP BY ALL
),
durations AS (
    SELECT
        strftime(this.reached_at, '%Y%m%d') AS day,
        this.stage_no AS from_stage,
        epoch_ms(next.reached_at) - epoch_ms(this.reached_at) AS ms
    FROM reached AS this
    JOIN reached AS next ON next.order_id = this.order_id AND next.stage_no = this.stage_no + 1
)
SELECT
    day,
    from_stage,
    count(*) AS order_count,
    count(*) FILTER (ms < 0) AS negative_count,
    avg(ms) AS avg_ms,
    list(ms ORDER BY ms)[(50 * count(*) + 99) // 100] AS p50_ms,
    list(ms ORDER BY ms)[(95 * count(*) + 99) // 100] AS p95_ms
FROM durations
GROUP BY day, from_stage
