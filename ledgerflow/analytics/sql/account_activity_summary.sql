WITH payments AS (
    SELECT * FROM dds_operations WHERE status = 'done'
    QUALIFY transaction_dt = min(transaction_dt) OVER (PARTITION BY operation_id)
),
involved AS (SELECT *, unnest(list_distinct([account_number_from, account_number_to])) AS account_number FROM payments),
main AS (
    SELECT DISTINCT ON (account_number) account_number, currency_code AS main_currency
    FROM involved
    GROUP BY account_number, currency_code
    ORDER BY count(*) DESC, currency_code
)
SELECT account_number, min(transaction_dt) AS first_at, max(transaction_dt) AS last_at,
       count(*) FILTER (account_number_from = account_number) AS sent_count,
       count(*) FILTER (account_number_to = account_number) AS received_count,
       count(DISTINCT transaction_dt::DATE) AS active_days,
       count(DISTINCT coalesce(nullif(account_number_from, account_number), nullif(account_number_to, account_number)))
           AS counterparties,
       main_currency
FROM involved JOIN main USING (account_number)
GROUP BY account_number, main_currency
