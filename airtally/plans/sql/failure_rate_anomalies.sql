WITH compared AS (
    SELECT
        this.hour,
        this.province,
        this.total_orders AS n,
        this.failed_orders AS f,
        sum(past.failed_orders) / sum(past.total_orders) AS p
    FROM province_hours AS this
    LEFT JOIN province_hours AS past
        ON past.province = this.province
        AND past.hour_start >= this.hour_start - INTERVAL 168 HOURS
        AND past.hour_start < this.hour_start
    GROUP BY ALL
)
SELECT
    hour,
    province,
    n AS total_orders,
    f AS failed_orders,
    p AS baseline_rate,
    CASE
        WHEN p > 0 AND p < 1 THEN if(f / n = p, 0, (f - n * p) / sqrt(n * p * (1 - p)))
    END AS z_score
FROM compared
