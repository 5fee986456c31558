WITH steps AS (
    SELECT transaction_type, status AS from_status, lead(status) OVER operation AS to_status,
           date_diff('microsecond', transaction_dt, lead(transaction_dt) OVER operation) / 1e6 AS seconds
    FROM dds_operations
    WINDOW operation AS (PARTITION BY operation_id ORDER BY transaction_dt)
)
SELECT transaction_type, from_status, to_status, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY transaction_type, from_status) AS share,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM steps
GROUP BY transaction_type, from_status, to_status
