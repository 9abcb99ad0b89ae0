WITH activity AS (
    SELECT phoneno, date, min(date) OVER (PARTITION BY phoneno) AS cohort
    FROM (SELECT DISTINCT phoneno, start_ts::DATE AS date FROM topups WHERE phoneno <> '')
),
cohorts AS (SELECT cohort, count(DISTINCT phoneno) AS cohort_size FROM activity GROUP BY cohort)
SELECT
    strftime(cohort, '%Y%m%d') AS cohort_day,
    (date - cohort)::INTEGER AS days_since,
    count(*) AS active_subscribers,
    cohort_size,
    count(*) / cohort_size AS retention
FROM activity JOIN cohorts USING (cohort)
GROUP BY cohort, date, cohort_size
