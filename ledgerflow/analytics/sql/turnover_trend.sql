WITH pairs AS (
    SELECT o.*, o.transaction_dt::DATE AS day, r.date_update AS rate_time, r.currency_with_div,
           o.amount::DECIMAL(21, 0) * r.currency_with_div AS value
    FROM dds_operations o
    JOIN dds_currencies r ON (r.currency_code, r.date_update::DATE) = (o.currency_code, o.transaction_dt::DATE)
    WHERE o.status = 'done' AND r.currency_code_with = 420
),
daily AS (SELECT day, currency_code, sum(value) AS amount_total FROM pairs GROUP BY ALL)
SELECT d.day, d.currency_code, d.amount_total,
       sum(e.amount_total) FILTER (d.day - e.day < 7) AS total_7d,
       sum(e.amount_total) FILTER (e.day >= date_trunc('month', d.day)) AS month_to_date,
       sum(e.amount_total) FILTER (d.day - e.day = 7) AS week_before,
       (d.amount_total - week_before)::DOUBLE / nullif(abs(week_before), 0)::DOUBLE AS weekly_change
FROM daily d JOIN daily e ON e.currency_code = d.currency_code AND e.day <= d.day
GROUP BY d.day, d.currency_code, d.amount_total
