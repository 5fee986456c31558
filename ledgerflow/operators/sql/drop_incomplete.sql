FROM stg_transactions WHERE COLUMNS(*) IS NOT NULL
