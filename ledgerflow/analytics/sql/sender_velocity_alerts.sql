WITH starts AS (SELECT DISTINCT ON (operation_id) * FROM dds_operations ORDER BY transaction_dt)
SELECT operation_id, account_number_from, transaction_dt AS started_at,
       count(*) OVER recent AS operations_in_window, count(DISTINCT account_number_to) OVER recent AS recipients_in_window
FROM starts
WINDOW recent AS (
    PARTITION BY account_number_from ORDER BY transaction_dt RANGE BETWEEN INTERVAL 600 SECOND PRECEDING AND CURRENT ROW
)
QUALIFY operations_in_window >= 5
