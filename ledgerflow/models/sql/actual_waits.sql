SELECT operation_id,
       min(date_diff('microsecond', queued_at, transaction_dt))
           FILTER (status = 'done' AND transaction_dt > queued_at) / 1e6 AS actual_seconds
FROM (
    SELECT *, min(transaction_dt) FILTER (status = 'queued') OVER (PARTITION BY operation_id) AS queued_at
    FROM dds_operations
)
WHERE queued_at >= DATE '2022-12-01' GROUP BY operation_id
