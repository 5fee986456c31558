WITH windows AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, transaction_dt) - to_minutes(unnest([0, 15, 30, 45])) AS window_start, *
    FROM dds_operations
    WHERE status IN ('done', 'blocked')
)
SELECT window_start, country, count(*) AS decided_rows, count(*) FILTER (status = 'blocked') AS blocked_rows,
       blocked_rows / decided_rows AS blocked_share
FROM windows
GROUP BY window_start, country
