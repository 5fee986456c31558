WITH flagged AS (
    SELECT *, (operation_id || account_number_from || account_number_to || currency_code || country || status
               || transaction_type || amount || transaction_dt) IS NULL AS has_null
    FROM stg_transactions
),
offered AS (
    SELECT transaction_dt::DATE AS day, operation_id, transaction_dt, has_null
    FROM flagged
    WHERE transaction_dt IS NOT NULL AND coalesce(account_number_from > 0, true)
),
keys AS (
    SELECT day, count(*) AS copies, count(*) FILTER (has_null) AS with_null, bool_or(d.status IS NOT NULL) AS held
    FROM offered LEFT JOIN dds_operations d USING (operation_id, transaction_dt)
    GROUP BY day, operation_id, transaction_dt
),
first_attempt AS (
    SELECT day, 1 AS attempt, sum(copies)::BIGINT AS offered_rows, sum(with_null)::BIGINT AS null_rows,
           count(*) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (held) AS held_keys
    FROM keys
    GROUP BY day
),
attempts AS (
    FROM first_attempt
    UNION ALL
    SELECT day, 2, count(*) FILTER (with_null < copies), 0, 0, count(*) FILTER (with_null < copies AND held)
    FROM keys
    WHERE day IN (SELECT day FROM first_attempt WHERE null_rows + repeated_keys + held_keys > 0)
    GROUP BY day
)
SELECT *, null_rows + repeated_keys + held_keys = 0 AS appended,
       (SELECT count(*) FROM dds_operations WHERE transaction_dt::DATE = day)
       + if(null_rows + repeated_keys + held_keys = 0, offered_rows, 0) AS stored_rows
FROM attempts
