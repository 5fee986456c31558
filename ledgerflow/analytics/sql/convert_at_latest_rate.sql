SELECT operation_id, transaction_dt, o.currency_code, amount, date_update AS rate_time, currency_with_div,
       amount::DECIMAL(21, 0) * currency_with_div AS amount_usd
FROM (FROM dds_operations WHERE status = 'done') o
ASOF LEFT JOIN (FROM dds_currencies WHERE currency_code_with = 420) r
    ON o.currency_code = r.currency_code AND o.transaction_dt >= r.date_update
