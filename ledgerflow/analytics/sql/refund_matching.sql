WITH payments AS (
    SELECT * FROM dds_operations WHERE status = 'done'
    QUALIFY transaction_dt = min(transaction_dt) OVER (PARTITION BY operation_id)
)
SELECT DISTINCT ON (r.operation_id)
       r.operation_id AS refund_id, r.transaction_dt AS refund_at, r.amount AS refund_amount,
       p.operation_id AS purchase_id, p.transaction_dt AS purchase_at, p.amount AS purchase_amount
FROM (FROM payments WHERE transaction_type = 'refund') r
LEFT JOIN (FROM payments WHERE transaction_type = 'purchase') p
    ON p.account_number_from = r.account_number_from AND p.account_number_to = r.account_number_to
   AND p.currency_code = r.currency_code AND p.amount >= abs(r.amount::HUGEINT)
   AND p.transaction_dt < r.transaction_dt AND p.transaction_dt >= r.transaction_dt - INTERVAL 720 HOUR
ORDER BY p.amount = abs(r.amount::HUGEINT) DESC, p.transaction_dt DESC, p.operation_id
