SELECT currency_code, count(*) / 78 FROM dds_operations
WHERE status = 'done' AND transaction_dt::DATE BETWEEN DATE '2022-10-01' AND DATE '2022-12-17' GROUP BY ALL
