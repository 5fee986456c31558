WITH gaps AS (
    SELECT *, transaction_dt > lag(transaction_dt) OVER sender + INTERVAL 30 MINUTE AS starts_new
    FROM dds_operations
    WINDOW sender AS (PARTITION BY account_number_from ORDER BY transaction_dt)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_new) OVER (PARTITION BY account_number_from ORDER BY transaction_dt) AS session
    FROM gaps
)
SELECT account_number_from, min(transaction_dt) AS session_start, max(transaction_dt) AS session_end,
       count(*) AS row_count, count(*) FILTER (status = 'done') AS done_rows,
       count(*) FILTER (status = 'blocked') AS blocked_rows
FROM numbered
GROUP BY account_number_from, session
