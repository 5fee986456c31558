WITH lines AS (
    SELECT transaction_dt::DATE AS day,
           array_to_string([
               if(regexp_matches(field, '[;"]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
               FOR field IN [
                   operation_id, account_number_from::TEXT, account_number_to::TEXT, currency_code::TEXT, country,
                   status, transaction_type, amount::TEXT, strftime(transaction_dt, '%Y-%m-%d %H:%M:%S.%f')
               ]
           ], ';') AS line
    FROM src_transactions
    WHERE transaction_dt IS NOT NULL
)
FROM lines WHERE NOT regexp_matches(line, '[\r\n]')
