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
),
clean_payments AS (
    SELECT DISTINCT ON (operation_id, transaction_dt) *
    FROM staged_payments
    WHERE COLUMNS(*) IS NOT NULL AND account_number_from > 0
    ORDER BY account_number_from, account_number_to, currency_code, country, status, transaction_type, amount
),
clean_rates AS (
    SELECT DISTINCT ON (currency_code, currency_code_with, date_update) *
    FROM staged_rates
    WHERE COLUMNS(*) IS NOT NULL
    ORDER BY currency_with_div
),
pairs AS (
    SELECT o.*, o.transaction_dt::DATE AS day, r.date_update AS rate_time, r.currency_with_div,
           o.amount::DECIMAL(21, 0) * r.currency_with_div AS value
    FROM clean_payments o
    JOIN clean_rates r ON (r.currency_code, r.date_update::DATE) = (o.currency_code, o.transaction_dt::DATE)
    WHERE o.status = 'done' AND r.currency_code_with = 420
),
metrics AS (
    SELECT day AS date_update, currency_code AS currency_from,
           sum(value)::DECIMAL(17, 3) AS amount_total,
           count(*) AS cnt_transactions,
           ((2000 * count(*) + count(DISTINCT account_number_from)) // (2 * count(DISTINCT account_number_from))
               * 0.001)::DECIMAL(17, 3) AS avg_transactions_per_account,
           count(DISTINCT account_number_from) AS cnt_accounts_make_transactions
    FROM pairs
    GROUP BY ALL
)
FROM metrics
