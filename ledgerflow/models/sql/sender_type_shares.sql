SELECT account_number_from,
       avg((transaction_type = 'purchase')::INTEGER) AS purchase_share,
       avg((transaction_type = 'transfer')::INTEGER) AS transfer_share,
       avg((transaction_type = 'bill')::INTEGER) AS bill_share,
       avg((transaction_type = 'cash_out')::INTEGER) AS cash_out_share
FROM dds_operations WHERE status = 'done' GROUP BY ALL
