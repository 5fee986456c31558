WITH pairs AS (
    SELECT o.*, o.transaction_dt::DATE AS day, r.date_update AS rate_time, r.currency_with_div,
           o.amount::DECIMAL(21, 0) * r.currency_with_div AS value
    FROM dds_operations o
    JOIN dds_currencies r ON (r.currency_code, r.date_update::DATE) = (o.currency_code, o.transaction_dt::DATE)
    WHERE o.status = 'done' AND r.currency_code_with = 420
),
metrics AS (
    SELECT day AS date_update, currency_code AS currency_from,
           sum(value)::DECIMAL(38, 3) AS amount_total,
           count(*) AS cnt_transactions,
           ((2000 * count(*) + count(DISTINCT account_number_from)) // (2 * count(DISTINCT account_number_from))
               * 0.001)::DECIMAL(17, 3) AS avg_transactions_per_account,
           count(DISTINCT account_number_from) AS cnt_accounts_make_transactions
    FROM pairs
    GROUP BY ALL
)
SELECT date_update, currency_from,
       CASE WHEN s.amount_total IS NULL THEN 'missing'
            WHEN f.amount_total IS NULL THEN 'orphan'
            WHEN s.amount_total = f.amount_total AND s.cnt_transactions = f.cnt_transactions
                 AND s.avg_transactions_per_account = f.avg_transactions_per_account
                 AND s.cnt_accounts_make_transactions = f.cnt_accounts_make_transactions THEN 'equal'
            ELSE 'stale' END AS state,
       s.amount_total AS stored_amount, f.amount_total AS fresh_amount,
       s.cnt_transactions AS stored_count, f.cnt_transactions AS fresh_count,
       (coalesce(f.amount_total, 0) - coalesce(s.amount_total, 0))::DECIMAL(38, 3) AS amount_difference
FROM cdm_global_metrics s FULL JOIN metrics f USING (date_update, currency_from)
