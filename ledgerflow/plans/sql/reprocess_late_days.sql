WITH clean_payments AS (
    SELECT DISTINCT ON (operation_id, transaction_dt) * EXCLUDE (loaded_at)
    FROM stg_transactions
    WHERE COLUMNS(*) IS NOT NULL AND account_number_from > 0 AND transaction_dt < DATE '2023-01-01'
    ORDER BY account_number_from, account_number_to, currency_code, country, status, transaction_type, amount
),
clean_rates AS (
    SELECT DISTINCT ON (currency_code, currency_code_with, date_update) *
    FROM stg_currencies
    WHERE COLUMNS(*) IS NOT NULL AND date_update < DATE '2023-01-01'
    ORDER BY id
),
operations AS (
    SELECT *, false AS late FROM dds_operations
    UNION ALL
    SELECT *, true FROM clean_payments ANTI JOIN dds_operations USING (operation_id, transaction_dt)
),
rates AS (
    SELECT *, false AS late FROM dds_currencies
    UNION ALL
    SELECT *, true FROM clean_rates ANTI JOIN dds_currencies USING (currency_code, currency_code_with, date_update)
),
pairs AS (
    SELECT o.*, o.transaction_dt::DATE AS day, r.date_update AS rate_time, r.currency_with_div,
           o.amount::DECIMAL(21, 0) * r.currency_with_div AS value, o.late OR r.late AS late_pair
    FROM operations o
    JOIN rates r ON (r.currency_code, r.date_update::DATE) = (o.currency_code, o.transaction_dt::DATE)
    WHERE o.status = 'done' AND r.currency_code_with = 420
),
metrics AS (
    SELECT day AS date_update, currency_code AS currency_from,
           sum(value)::DECIMAL(17, 3) AS amount_total,
           count(*) AS cnt_transactions,
           ((2000 * count(*) + count(DISTINCT account_number_from)) // (2 * count(DISTINCT account_number_from))
               * 0.001)::DECIMAL(17, 3) AS avg_transactions_per_account,
           count(DISTINCT account_number_from) AS cnt_accounts_make_transactions,
           count(*) FILTER (late_pair) AS late_pairs
    FROM pairs
    GROUP BY ALL
)
FROM metrics WHERE late_pairs > 0
