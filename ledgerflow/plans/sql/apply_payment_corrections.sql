WITH clean_payments AS (
    SELECT DISTINCT ON (operation_id, transaction_dt) * EXCLUDE (loaded_at)
    FROM stg_transactions
    WHERE COLUMNS(*) IS NOT NULL AND account_number_from > 0
    ORDER BY loaded_at DESC,
             account_number_from, account_number_to, currency_code, country, status, transaction_type, amount
),
changed AS (FROM clean_payments EXCEPT FROM dds_operations)
SELECT changed.*, if(d.status IS NULL, 'inserted', 'updated') AS change_kind
FROM changed LEFT JOIN dds_operations d USING (operation_id, transaction_dt)
UNION ALL
SELECT *, 'unchanged' FROM dds_operations ANTI JOIN changed USING (operation_id, transaction_dt)
