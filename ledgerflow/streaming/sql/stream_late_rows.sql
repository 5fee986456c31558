WITH loads AS (
    SELECT loaded_at, (SELECT max(transaction_dt) FROM stg_transactions s WHERE s.loaded_at < l.loaded_at) AS high_water
    FROM (SELECT DISTINCT loaded_at FROM stg_transactions) l
)
SELECT loaded_at,
       CASE WHEN transaction_dt IS NULL THEN 'undated'
            WHEN transaction_dt < high_water - INTERVAL 48 HOUR THEN 'late'
            ELSE 'on_time' END AS route,
       count(*) AS row_count, min(transaction_dt) AS earliest_dt, max(transaction_dt) AS latest_dt
FROM stg_transactions JOIN loads USING (loaded_at)
GROUP BY ALL
