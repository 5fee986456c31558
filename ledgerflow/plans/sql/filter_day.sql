FROM stg_transactions WHERE transaction_dt >= DATE '2022-10-01'
