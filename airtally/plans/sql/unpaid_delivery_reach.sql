WITH RECURSIVE all_links (a, b) AS (
    FROM payment_edges UNION SELECT payphoneno, phoneno FROM payment_edges
),
links AS (
    FROM all_links
    QUALIFY count(*) OVER (PARTITION BY a) <= 100 AND count(*) OVER (PARTITION BY b) <= 100
),
reached (phoneno, hops, nearest_suspect) USING KEY (phoneno) AS (
    SELECT DISTINCT phoneno, 0, phoneno
    FROM order_records
    WHERE stage_no = 5 AND is_success AND phoneno <> ''
        AND order_id NOT IN (SELECT order_id FROM order_records WHERE stage_no = 3 AND is_success)
    UNION ALL
    SELECT b, min(hops) + 1, min(nearest_suspect)
    FROM reached JOIN links ON a = phoneno
    WHERE b NOT IN (SELECT phoneno FROM recurring.reached)
    GROUP BY b
)
FROM reached
