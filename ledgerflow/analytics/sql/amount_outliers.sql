WITH payments AS (
    SELECT * FROM dds_operations WHERE status = 'done'
    QUALIFY transaction_dt = min(transaction_dt) OVER (PARTITION BY operation_id)
),
medians AS (
    SELECT account_number_from, currency_code, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
    FROM payments
    GROUP BY account_number_from, currency_code
    HAVING count(*) >= 10
),
deviations AS (
    SELECT *, abs(amount::DECIMAL(38, 0) - median_amount) AS deviation
    FROM payments JOIN medians USING (account_number_from, currency_code)
),
spreads AS (
    SELECT account_number_from, currency_code,
           list(deviation ORDER BY deviation)[(count(*) + 1) // 2] AS median_deviation
    FROM deviations
    GROUP BY account_number_from, currency_code
)
SELECT operation_id, account_number_from, currency_code, amount, median_amount, median_deviation
FROM deviations JOIN spreads USING (account_number_from, currency_code)
WHERE median_deviation > 0 AND deviation > 10 * median_deviation
