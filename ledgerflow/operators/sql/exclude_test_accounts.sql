FROM stg_transactions WHERE account_number_from > 0
