WITH payments AS (
    SELECT * FROM dds_operations WHERE status = 'done'
    QUALIFY transaction_dt = min(transaction_dt) OVER (PARTITION BY operation_id)
),
hops AS (
    FROM payments WHERE transaction_type = 'transfer' AND amount > 0 AND account_number_from <> account_number_to
)
SELECT x.operation_id AS first_id, y.operation_id AS second_id, z.operation_id AS third_id,
       x.account_number_from AS account_number, x.currency_code, least(x.amount, y.amount, z.amount) AS returned_amount
FROM hops x
JOIN hops y ON y.account_number_from = x.account_number_to AND y.currency_code = x.currency_code
JOIN hops z ON z.account_number_from = y.account_number_to AND z.currency_code = x.currency_code
WHERE z.account_number_to = x.account_number_from
  AND x.transaction_dt < y.transaction_dt AND y.transaction_dt < z.transaction_dt
  AND z.transaction_dt <= x.transaction_dt + INTERVAL 168 HOUR
