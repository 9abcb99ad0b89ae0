WITH RECURSIVE nodes AS (
    SELECT
        phoneno,
        sum(leaves) AS payers,
        sum(1 - leaves)::BIGINT AS recipients,
        count(*) OVER () AS n
    FROM (
        SELECT phoneno, 1 AS leaves FROM payment_edges
        UNION ALL
        SELECT payphoneno, 0 FROM payment_edges
    )
    GROUP BY phoneno
),
ranks AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM nodes
    UNION ALL
    SELECT ranks.* REPLACE (
        iteration + 1 AS iteration,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(payers = 0, score, 0)) OVER () / n) AS score
    )
    FROM ranks
    LEFT JOIN (
        SELECT payphoneno, sum(score / payers) AS inflow
        FROM ranks JOIN payment_edges USING (phoneno)
        GROUP BY payphoneno
    ) ON payphoneno = phoneno
    WHERE iteration < 10
)
SELECT phoneno, recipients, score FROM ranks WHERE iteration = 10
