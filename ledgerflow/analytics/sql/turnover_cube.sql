WITH pairs AS (
    SELECT o.*, o.transaction_dt::DATE AS day, r.date_update AS rate_time, r.currency_with_div,
           o.amount::DECIMAL(21, 0) * r.currency_with_div AS value, date_trunc('month', day)::DATE AS month
    FROM dds_operations o
    JOIN dds_currencies r ON (r.currency_code, r.date_update::DATE) = (o.currency_code, o.transaction_dt::DATE)
    WHERE o.status = 'done' AND r.currency_code_with = 420
)
SELECT month, currency_code, country, transaction_type,
       sum(value) AS amount_total, count(*) AS cnt_transactions, count(DISTINCT account_number_from) AS senders
FROM pairs
GROUP BY month, CUBE (currency_code, country, transaction_type)
