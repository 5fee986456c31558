SELECT operation_id, transaction_dt AS t FROM stg_transactions WHERE t IS NOT NULL
