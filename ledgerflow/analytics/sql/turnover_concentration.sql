WITH pairs AS (
    SELECT o.*, o.transaction_dt::DATE AS day, r.date_update AS rate_time, r.currency_with_div,
           o.amount::DECIMAL(21, 0) * r.currency_with_div AS value
    FROM dds_operations o
    JOIN dds_currencies r ON (r.currency_code, r.date_update::DATE) = (o.currency_code, o.transaction_dt::DATE)
    WHERE o.status = 'done' AND r.currency_code_with = 420
),
senders AS (SELECT account_number_from, sum(value) AS amount_total FROM pairs GROUP BY ALL)
SELECT account_number_from, row_number() OVER ranking AS position, amount_total,
       sum(amount_total) OVER ranking AS running_total,
       (sum(amount_total) OVER ranking)::DOUBLE / nullif(sum(amount_total) OVER (), 0)::DOUBLE AS running_share
FROM senders
WINDOW ranking AS (ORDER BY amount_total DESC, account_number_from)
