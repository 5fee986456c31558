SELECT date_trunc('month', transaction_dt)::DATE, currency_code, list((operation_id, transaction_dt, amount))
FROM dds_operations WHERE status = 'done' GROUP BY ALL
