SELECT table_name, day, count(*) AS row_count
FROM (
    SELECT 'stg_transactions' AS table_name, transaction_dt::DATE AS day FROM stg_transactions
    UNION ALL SELECT 'stg_currencies', date_update::DATE FROM stg_currencies
    UNION ALL SELECT 'dds_operations', transaction_dt::DATE FROM dds_operations
    UNION ALL SELECT 'dds_currencies', date_update::DATE FROM dds_currencies
    UNION ALL SELECT 'cdm_global_metrics', date_update FROM cdm_global_metrics
)
GROUP BY ALL
