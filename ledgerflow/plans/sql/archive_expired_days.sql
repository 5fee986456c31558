WITH stored AS (
    SELECT 'stg_transactions' AS table_name, transaction_dt::DATE AS day, amount::DECIMAL(38, 3) AS value
    FROM stg_transactions
    UNION ALL SELECT 'stg_currencies', date_update::DATE, currency_with_div FROM stg_currencies
    UNION ALL SELECT 'dds_operations', transaction_dt::DATE, amount FROM dds_operations
    UNION ALL SELECT 'dds_currencies', date_update::DATE, currency_with_div FROM dds_currencies
    UNION ALL SELECT 'cdm_global_metrics', date_update, amount_total FROM cdm_global_metrics
)
SELECT table_name, if(day < DATE '2022-11-15' AND day <> DATE '2022-10-18', 'archive', 'live') AS place, day,
       count(*) AS row_count, coalesce(sum(value), 0)::DECIMAL(38, 3) AS value_sum
FROM stored
GROUP BY ALL
