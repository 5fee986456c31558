WITH payments AS (
    SELECT 'stg_transactions' AS table_name, *, operation_id IS NULL OR loaded_at IS NULL AS has_null, false AS surplus
    FROM stg_transactions
    UNION ALL BY NAME
    SELECT 'dds_operations' AS table_name, *,
           operation_id IS NULL OR account_number_from IS NULL OR account_number_to IS NULL OR currency_code IS NULL
           OR country IS NULL OR status IS NULL OR transaction_type IS NULL OR amount IS NULL
           OR transaction_dt IS NULL AS has_null,
           row_number() OVER (PARTITION BY operation_id, transaction_dt) > 1 AS surplus
    FROM dds_operations
),
rates AS (
    SELECT 'stg_currencies' AS table_name, date_update, id IS NULL AS has_null, false AS surplus
    FROM stg_currencies
    UNION ALL
    SELECT 'dds_currencies', date_update,
           date_update IS NULL OR currency_code IS NULL OR currency_code_with IS NULL OR currency_with_div IS NULL,
           row_number() OVER (PARTITION BY currency_code, currency_code_with, date_update) > 1
    FROM dds_currencies
),
checked AS (
    SELECT table_name, has_null, surplus,
           NOT regexp_full_match(operation_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
           OR list_bool_or([NOT regexp_full_match(text, '[^\r\n]{1,30}') FOR text IN [country, status, transaction_type]])
           OR transaction_dt <> date_trunc('millisecond', transaction_dt) AS misfit
    FROM payments
    UNION ALL
    SELECT table_name, has_null, surplus, date_update <> date_trunc('second', date_update) FROM rates
    UNION ALL
    SELECT 'cdm_global_metrics',
           date_update IS NULL OR currency_from IS NULL OR amount_total IS NULL OR cnt_transactions IS NULL
           OR avg_transactions_per_account IS NULL OR cnt_accounts_make_transactions IS NULL,
           row_number() OVER (PARTITION BY date_update, currency_from) > 1, false
    FROM cdm_global_metrics
)
SELECT table_name, count(has_null) AS row_count, count(*) FILTER (has_null) AS null_rows,
       count(*) FILTER (misfit) AS misfit_rows, count(*) FILTER (surplus) AS surplus_rows
FROM unnest(['stg_transactions', 'stg_currencies', 'dds_operations', 'dds_currencies', 'cdm_global_metrics']) t(table_name)
LEFT JOIN checked USING (table_name)
GROUP BY table_name
