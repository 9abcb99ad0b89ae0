SELECT
    this.hour,
    this.province,
    this.total_orders,
    sum(past.total_orders)::BIGINT AS orders_24h,
    sum(past.total_orders - past.failed_orders)::BIGINT AS successes_24h,
    successes_24h / orders_24h AS success_rate_24h
FROM province_hours AS this
JOIN province_hours AS past
    ON past.province = this.province
    AND past.hour_start BETWEEN this.hour_start - INTERVAL 23 HOURS AND this.hour_start
GROUP BY 1, 2, 3
