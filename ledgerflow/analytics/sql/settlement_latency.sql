WITH queued AS (
    SELECT DISTINCT ON (operation_id) * FROM dds_operations WHERE status = 'queued' ORDER BY transaction_dt
),
waits AS (
    SELECT q.operation_id, q.transaction_dt::DATE AS day, q.transaction_type,
           min(date_diff('microsecond', q.transaction_dt, d.transaction_dt)) / 1e6 AS wait
    FROM queued q
    LEFT JOIN dds_operations d
        ON d.operation_id = q.operation_id AND d.status = 'done' AND d.transaction_dt > q.transaction_dt
    GROUP BY ALL
),
sorted AS (
    SELECT day, transaction_type, count(*) AS queued, count(wait) AS settled, list(wait ORDER BY wait) AS waits
    FROM waits
    GROUP BY ALL
)
SELECT * EXCLUDE (waits), waits[(settled + 1) // 2] AS median_seconds,
       waits[(95 * settled + 99) // 100] AS p95_seconds, waits[settled] AS max_seconds
FROM sorted
