WITH clean_payments AS (
    SELECT DISTINCT ON (operation_id, transaction_dt) * EXCLUDE (loaded_at)
    FROM stg_transactions
    WHERE COLUMNS(*) IS NOT NULL AND account_number_from > 0
    ORDER BY account_number_from, account_number_to, currency_code, country, status, transaction_type, amount
),
operations AS (
    FROM dds_operations
    UNION ALL
    FROM clean_payments ANTI JOIN dds_operations USING (operation_id, transaction_dt)
)
FROM operations
