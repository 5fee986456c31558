WITH staged AS (
    SELECT 'before' AS stage, * FROM stg_transactions
    UNION ALL
    SELECT 'after', * FROM stg_transactions WHERE loaded_at::DATE NOT IN (DATE '2023-01-14', DATE '2023-01-15')
),
clean_payments AS (
    SELECT DISTINCT ON (stage, operation_id, transaction_dt) * EXCLUDE (loaded_at)
    FROM staged
    WHERE COLUMNS(*) IS NOT NULL AND account_number_from > 0
    ORDER BY loaded_at, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount
),
clean_rates AS (
    SELECT DISTINCT ON (currency_code, currency_code_with, date_update) *
    FROM stg_currencies
    WHERE COLUMNS(*) IS NOT NULL
    ORDER BY id
),
operations AS (
    SELECT unnest(['before', 'after']) AS stage, * FROM dds_operations
    UNION ALL
    FROM clean_payments ANTI JOIN dds_operations USING (operation_id, transaction_dt)
),
rates AS (
    FROM dds_currencies
    UNION ALL
    FROM clean_rates ANTI JOIN dds_currencies USING (currency_code, currency_code_with, date_update)
),
marts AS (
    SELECT stage, o.transaction_dt::DATE AS day, o.currency_code AS currency_from,
           sum(o.amount::DECIMAL(21, 0) * r.currency_with_div)::DECIMAL(17, 3) AS total,
           count(*) AS pairs, count(DISTINCT account_number_from) AS senders
    FROM operations o
    JOIN rates r ON (r.currency_code, r.date_update::DATE) = (o.currency_code, o.transaction_dt::DATE)
    WHERE o.status = 'done' AND r.currency_code_with = 420
    GROUP BY ALL
)
SELECT day AS date_update, currency_from, b.total AS amount_before, b.pairs AS cnt_before,
       a.total AS amount_total, a.pairs AS cnt_transactions,
       ((2000 * a.pairs + a.senders) // (2 * a.senders) * 0.001)::DECIMAL(17, 3) AS avg_transactions_per_account,
       a.senders AS cnt_accounts_make_transactions
FROM (FROM marts WHERE stage = 'before') b
FULL JOIN (FROM marts WHERE stage = 'after') a USING (day, currency_from)
