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
)
FROM staged_payments
