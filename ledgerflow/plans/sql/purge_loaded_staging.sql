FROM stg_transactions
ANTI JOIN dds_operations USING (
    operation_id, transaction_dt,
    account_number_from, account_number_to, currency_code, country, status, transaction_type, amount
)
