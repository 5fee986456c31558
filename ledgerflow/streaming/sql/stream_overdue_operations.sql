WITH queued AS (
    SELECT DISTINCT ON (operation_id) * FROM dds_operations WHERE status = 'queued' ORDER BY transaction_dt
)
SELECT operation_id, account_number_from, amount, transaction_dt AS queued_at, queued_at + INTERVAL 1 HOUR AS deadline
FROM queued q
WHERE deadline < (SELECT max(transaction_dt) FROM dds_operations)
  AND NOT EXISTS (
      FROM dds_operations o
      WHERE o.operation_id = q.operation_id AND o.status IN ('done', 'blocked')
        AND o.transaction_dt <= q.transaction_dt + INTERVAL 1 HOUR
  )
