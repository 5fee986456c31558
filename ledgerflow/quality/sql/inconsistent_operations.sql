WITH marked AS (
    SELECT *, bool_or(status IN ('done', 'blocked')) OVER (PARTITION BY operation_id ORDER BY transaction_dt) AS ended
    FROM dds_operations
)
SELECT operation_id, min(transaction_dt) AS first_at, count(*) AS row_count,
       count(*) FILTER (status = 'done') > 1 AS done_twice,
       bool_or(status = 'done') AND bool_or(status = 'blocked') AS done_and_blocked,
       count(DISTINCT (account_number_from, account_number_to, currency_code, amount)) > 1 AS values_changed,
       bool_or(ended AND status IN ('queued', 'processing')) AS out_of_order
FROM marked
GROUP BY operation_id
HAVING done_twice OR done_and_blocked OR values_changed OR out_of_order
