SELECT record_id, first_loaded_at, copies, times_logged
FROM (
    SELECT
        * EXCLUDE (record_id, loaded_at),
        min(record_id) AS record_id,
        min(loaded_at) AS first_loaded_at,
        count(*) AS copies,
        count(DISTINCT record_id) AS times_logged
    FROM recharge_records
    GROUP BY ALL
)
