WITH payments AS (
    SELECT order_id, province, payable, end_ts::DATE AS paid_on
    FROM order_records
    WHERE stage_no = 3 AND is_success AND end_ts IS NOT NULL AND payable IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY end_ts, record_id) = 1
),
deliveries AS (
    SELECT order_id, min(end_ts)::DATE AS delivered_on
    FROM order_records
    WHERE stage_no = 5 AND is_success
    GROUP BY ALL
),
orders AS (
    SELECT *, if(delivered_on < paid_on, paid_on, delivered_on) AS released_on
    FROM payments LEFT JOIN deliveries USING (order_id)
),
days AS (SELECT DISTINCT province, unnest([paid_on, released_on]) AS book_on FROM orders)
SELECT
    province,
    strftime(book_on, '%Y%m%d') AS book_day,
    sum(if(paid_on < book_on AND (released_on < book_on) IS NOT TRUE, payable, 0))::DOUBLE
        AS opening_balance,
    sum(if(paid_on = book_on, payable, 0))::DOUBLE AS collected_amount,
    sum(if(released_on = book_on, payable, 0))::DOUBLE AS released_amount,
    sum(if(paid_on <= book_on AND (released_on <= book_on) IS NOT TRUE, payable, 0))::DOUBLE
        AS closing_balance,
    count(*) FILTER (paid_on <= book_on AND (released_on <= book_on) IS NOT TRUE) AS open_orders
FROM days JOIN orders USING (province)
WHERE book_on IS NOT NULL
GROUP BY province, book_on
