WITH totals AS (
    SELECT
        stage_no,
        day,
        hour,
        minute,
        province AS provience,
        count(*) AS totalorder,
        count(*) FILTER (is_success) AS totalsuccessorder,
        count(*) FILTER (NOT is_success) AS failureamount,
        sum(amount)::DOUBLE AS money,
        len(coalesce(minute, hour, day)) AS digits
    FROM (FROM requests UNION ALL FROM notifications)
    GROUP BY stage_no, province, day, ROLLUP (hour, minute)
)
SELECT table_name, day, hour, minute, provience, totalorder, totalsuccessorder, failureamount, money
FROM (
    SELECT 'table12' AS table_name, provience, hour, failureamount
    FROM totals WHERE stage_no = 5 AND digits = 10
    UNION ALL BY NAME
    SELECT 'table13' AS table_name, provience, totalorder, totalsuccessorder
    FROM totals WHERE stage_no = 5 AND digits = 8
    UNION ALL BY NAME
    SELECT 'table14' AS table_name, hour, totalsuccessorder, money
    FROM totals WHERE stage_no = 5 AND digits = 10
    UNION ALL BY NAME
    SELECT 'table21' AS table_name, day, provience, totalorder, totalsuccessorder
    FROM totals WHERE stage_no = 4 AND digits = 8
    UNION ALL BY NAME
    SELECT
        'table22' AS table_name, day, hour, minute, provience, totalorder, totalsuccessorder, money
    FROM totals WHERE stage_no = 4 AND digits = 12
)
