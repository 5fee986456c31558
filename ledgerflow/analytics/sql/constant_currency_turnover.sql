WITH pairs AS (
    SELECT o.*, o.transaction_dt::DATE AS day, r.date_update AS rate_time, r.currency_with_div,
           o.amount::DECIMAL(21, 0) * r.currency_with_div AS value, date_trunc('month', day)::DATE AS month
    FROM dds_operations o
    JOIN dds_currencies r ON (r.currency_code, r.date_update::DATE) = (o.currency_code, o.transaction_dt::DATE)
    WHERE o.status = 'done' AND r.currency_code_with = 420
),
openings AS (
    SELECT date_trunc('month', date_update)::DATE AS month, currency_code,
           arg_min(currency_with_div, date_update) AS opening_rate
    FROM dds_currencies
    WHERE currency_code_with = 420
    GROUP BY ALL
)
SELECT month, currency_code, opening_rate, sum(value) AS reported_total,
       sum(amount::DECIMAL(21, 0) * opening_rate) AS constant_total, reported_total - constant_total AS rate_effect
FROM pairs JOIN openings USING (month, currency_code)
GROUP BY month, currency_code, opening_rate
