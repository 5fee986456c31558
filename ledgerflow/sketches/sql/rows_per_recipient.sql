SELECT account_number_to, count(*) FROM src_transactions WHERE account_number_to IS NOT NULL GROUP BY ALL
