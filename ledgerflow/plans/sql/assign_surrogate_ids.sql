SELECT row_number() OVER (
           ORDER BY loaded_at, transaction_dt, operation_id,
                    account_number_from, account_number_to, currency_code, country, status, transaction_type, amount
       ) AS id,
       *
FROM stg_transactions
