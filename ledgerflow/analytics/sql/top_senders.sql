WITH pairs AS (
    SELECT o.*, o.transaction_dt::DATE AS day, r.date_update AS rate_time, r.currency_with_div,
           o.amount::DECIMAL(21, 0) * r.currency_with_div AS value, date_trunc('month', day)::DATE AS month
    FROM dds_operations o
    JOIN dds_currencies r ON (r.currency_code, r.date_update::DATE) = (o.currency_code, o.transaction_dt::DATE)
    WHERE o.status = 'done' AND r.currency_code_with = 420
),
senders AS (
    SELECT month, currency_code, account_number_from, sum(value) AS amount_total, count(*) AS cnt_transactions
    FROM pairs
    GROUP BY ALL
)
SELECT month, currency_code,
       (row_number() OVER (market ORDER BY amount_total DESC, account_number_from))::INTEGER AS position,
       account_number_from, amount_total, cnt_transactions,
       amount_total::DOUBLE / nullif(sum(amount_total) OVER market, 0)::DOUBLE AS share
FROM senders
WINDOW market AS (PARTITION BY month, currency_code)
QUALIFY position <= 10
