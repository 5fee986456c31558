WITH payments AS (
    SELECT * FROM dds_operations WHERE status = 'done'
    QUALIFY transaction_dt = min(transaction_dt) OVER (PARTITION BY operation_id)
),
entries AS (
    SELECT operation_id, 'debit' AS side, account_number_from AS account_number, currency_code, transaction_dt,
           -(amount::DECIMAL(38, 0)) AS delta
    FROM payments
    UNION ALL
    SELECT operation_id, 'credit', account_number_to, currency_code, transaction_dt, amount FROM payments
)
SELECT *, sum(delta) OVER wallet AS balance
FROM entries
WINDOW wallet AS (PARTITION BY account_number, currency_code ORDER BY transaction_dt, operation_id, side DESC)
