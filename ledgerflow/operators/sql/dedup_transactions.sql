SELECT DISTINCT ON (operation_id, transaction_dt) * EXCLUDE (loaded_at)
FROM stg_transactions
ORDER BY account_number_from, account_number_to, currency_code, country, status, transaction_type, amount
