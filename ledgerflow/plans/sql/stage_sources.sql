WITH staged_payments AS (
    SELECT * REPLACE (
        lower(operation_id) AS operation_id,
        nullif(country, '') AS country,
        nullif(status, '') AS status,
        nullif(transaction_type, '') AS transaction_type,
        date_trunc('millisecond', transaction_dt + INTERVAL 500 MICROSECOND) AS transaction_dt
    )
    FROM src_transactions s
    WHERE s.transaction_dt >= DATE '2022-10-01'
      AND regexp_full_match(s.operation_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
      AND NOT regexp_matches(coalesce(COLUMNS(['country', 'status', 'transaction_type']), ''), '[\r\n]|.{31}')
),
staged_rates AS (
    SELECT date_trunc('second', date_update + INTERVAL 500 MILLISECOND) AS date_update,
           currency_code, currency_code_with, try_cast(round(currency_with_div, 3) AS DECIMAL(5, 3)) AS currency_with_div
    FROM src_currencies s
    WHERE s.date_update >= DATE '2022-10-01' AND coalesce(abs(round(s.currency_with_div, 3)) < 100, true)
)
SELECT *, extracted_rows - staged_rows AS rejected_rows
FROM (
    SELECT 'transactions' AS feed, count(*) AS extracted_rows, (SELECT count(*) FROM staged_payments) AS staged_rows
    FROM src_transactions WHERE transaction_dt >= DATE '2022-10-01'
    UNION ALL
    SELECT 'currencies', count(*), (SELECT count(*) FROM staged_rates)
    FROM src_currencies WHERE date_update >= DATE '2022-10-01'
)
