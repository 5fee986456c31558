WITH flagged AS (
    SELECT *, (operation_id || account_number_from || account_number_to || currency_code || country || status
               || transaction_type || amount || transaction_dt) IS NULL AS has_null
    FROM stg_transactions
),
screened AS (
    SELECT operation_id, transaction_dt,
           CASE WHEN has_null THEN 'incomplete'
                WHEN account_number_from < 0 THEN 'test'
                WHEN account_number_from = 0 THEN 'zero' END AS fault
    FROM flagged
),
fates AS (
    SELECT transaction_dt::DATE AS day,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN row_number() OVER (PARTITION BY operation_id, transaction_dt, fault) > 1 THEN 'duplicate'
                WHEN d.status IS NOT NULL THEN 'held'
                ELSE 'new' END AS fate
    FROM screened LEFT JOIN dds_operations d USING (operation_id, transaction_dt)
)
SELECT day, count(*) AS staged_rows,
       count(*) FILTER (fate = 'incomplete') AS incomplete_rows,
       count(*) FILTER (fate = 'test') AS test_rows,
       count(*) FILTER (fate = 'zero') AS zero_sender_rows,
       count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
       count(*) FILTER (fate = 'held') AS held_rows,
       count(*) FILTER (fate = 'new') AS new_rows
FROM fates
GROUP BY day
