WITH arrivals AS (
    SELECT transaction_dt::DATE AS day, (min(loaded_at)::DATE - transaction_dt::DATE)::INTEGER AS delay_days
    FROM stg_transactions
    WHERE transaction_dt IS NOT NULL
    GROUP BY operation_id, transaction_dt
)
SELECT DISTINCT day, delay_days,
       count(*) OVER (PARTITION BY day, delay_days) AS arrived_keys,
       count(*) OVER by_delay AS arrived_so_far,
       cume_dist() OVER by_delay AS completeness
FROM arrivals
WINDOW by_delay AS (PARTITION BY day ORDER BY delay_days)
