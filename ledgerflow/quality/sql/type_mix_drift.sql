WITH counts AS (
    SELECT transaction_dt::DATE AS day, transaction_type, count(*) AS n
    FROM src_transactions
    WHERE transaction_dt IS NOT NULL
    GROUP BY ALL
),
sides AS (
    SELECT d.day, sum(if(c.day = d.day, n, 0)) AS own, sum(if(c.day < d.day, n, 0)) AS earlier
    FROM (SELECT DISTINCT day FROM counts) d JOIN counts c ON c.day BETWEEN d.day - 7 AND d.day
    GROUP BY d.day, transaction_type
),
gaps AS (
    SELECT *, abs(own / sum(own) OVER of_day - earlier / nullif(sum(earlier) OVER of_day, 0)) AS gap
    FROM sides
    WINDOW of_day AS (PARTITION BY day)
)
SELECT day, sum(own)::BIGINT AS row_count, sum(earlier)::BIGINT AS baseline_count, sum(gap) / 2 AS drift,
       count(*) FILTER (earlier = 0) AS new_types
FROM gaps
GROUP BY day
