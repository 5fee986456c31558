WITH clean_payments AS (
    SELECT DISTINCT ON (operation_id, transaction_dt) * EXCLUDE (loaded_at)
    FROM stg_transactions
    WHERE COLUMNS(*) IS NOT NULL AND account_number_from > 0
    ORDER BY account_number_from, account_number_to, currency_code, country, status, transaction_type, amount
),
clean_rates AS (
    SELECT DISTINCT ON (currency_code, currency_code_with, date_update) *
    FROM stg_currencies
    WHERE COLUMNS(*) IS NOT NULL
    ORDER BY id
),
operations AS (
    FROM dds_operations
    UNION ALL
    FROM clean_payments ANTI JOIN dds_operations USING (operation_id, transaction_dt)
),
rates AS (
    FROM dds_currencies
    UNION ALL
    FROM clean_rates ANTI JOIN dds_currencies USING (currency_code, currency_code_with, date_update)
),
pairs AS (
    SELECT o.*, o.transaction_dt::DATE AS day, r.date_update AS rate_time, r.currency_with_div,
           o.amount::DECIMAL(21, 0) * r.currency_with_div AS value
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
           count(DISTINCT account_number_from) AS cnt_accounts_make_transactions
    FROM pairs
    WHERE day >= DATE '2022-10-01'
    GROUP BY ALL
),
mart AS (
    FROM metrics
    UNION ALL
    FROM cdm_global_metrics ANTI JOIN metrics USING (date_update, currency_from)
),
stored AS (
    SELECT 'stg_transactions' AS table_name, transaction_dt::DATE AS day, amount::DECIMAL(38, 3) AS value
    FROM stg_transactions
    UNION ALL SELECT 'stg_currencies', date_update::DATE, currency_with_div FROM stg_currencies
    UNION ALL SELECT 'dds_operations', transaction_dt::DATE, amount FROM operations
    UNION ALL SELECT 'dds_currencies', date_update::DATE, currency_with_div FROM rates
    UNION ALL SELECT 'cdm_global_metrics', date_update, amount_total FROM mart
)
SELECT table_name,
       CASE WHEN date_diff('year', day, DATE '2023-03-01') >= 2 THEN 'year'
            WHEN date_diff('month', day, DATE '2023-03-01') >= 3 THEN 'month'
            WHEN day IS NOT NULL THEN 'day' END AS tier,
       date_trunc(tier, day)::DATE AS period,
       count(*) AS row_count, coalesce(sum(value), 0)::DECIMAL(38, 3) AS value_sum
FROM stored
GROUP BY ALL
