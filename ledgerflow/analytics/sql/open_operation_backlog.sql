WITH evenings AS (
    SELECT operation_id, unnest(generate_series(
               DATE '2022-10-01', (SELECT max(transaction_dt)::DATE FROM dds_operations), INTERVAL 1 DAY
           ))::DATE AS day
    FROM (SELECT DISTINCT operation_id FROM dds_operations)
)
SELECT day, currency_code, count(*) AS open_operations, sum(amount)::DECIMAL(38, 0) AS open_amount,
       min(transaction_dt) AS oldest_state_at
FROM evenings e
ASOF JOIN dds_operations o ON o.operation_id = e.operation_id AND e.day + INTERVAL 1 DAY > o.transaction_dt
WHERE status IN ('queued', 'processing')
GROUP BY ALL
