WITH pairs AS (
    SELECT o.*, o.transaction_dt::DATE AS day, r.date_update AS rate_time, r.currency_with_div,
           o.amount::DECIMAL(21, 0) * r.currency_with_div AS value
    FROM dds_operations o
    JOIN dds_currencies r ON (r.currency_code, r.date_update::DATE) = (o.currency_code, o.transaction_dt::DATE)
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
