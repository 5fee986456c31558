WITH payments AS (
    SELECT * FROM dds_operations WHERE status = 'done'
    QUALIFY transaction_dt = min(transaction_dt) OVER (PARTITION BY operation_id)
)
SELECT operation_id, lag(operation_id) OVER alike AS previous_operation_id, account_number_from, amount, transaction_dt,
       date_diff('microsecond', lag(transaction_dt) OVER alike, transaction_dt) / 1e6 AS gap_seconds
FROM payments
WINDOW alike AS (
    PARTITION BY account_number_from, account_number_to, currency_code, transaction_type, amount
    ORDER BY transaction_dt, operation_id
)
QUALIFY gap_seconds <= 60
