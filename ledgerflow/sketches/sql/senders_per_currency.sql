SELECT currency_code, list(account_number_from) FROM dds_operations WHERE status = 'done' GROUP BY ALL
