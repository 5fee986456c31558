SELECT account_number_from, NOT bool_or(strftime(transaction_dt, '%Y-%m') = '2022-12') AS churned
FROM dds_operations GROUP BY account_number_from HAVING bool_or(strftime(transaction_dt, '%Y-%m') = '2022-11')
