WITH payments AS (
    SELECT * FROM dds_operations WHERE status = 'done'
    QUALIFY transaction_dt = min(transaction_dt) OVER (PARTITION BY operation_id)
),
entries AS (
    SELECT operation_id, 'debit' AS side, account_number_from AS account_number, currency_code, transaction_dt,
           -(amount::DECIMAL(38, 0)) AS delta
    FROM payments
    UNION ALL
    SELECT operation_id, 'credit', account_number_to, currency_code, transaction_dt, amount FROM payments
),
booked AS (SELECT *, date_trunc('month', transaction_dt)::DATE AS booked_in FROM entries),
calendar AS (
    SELECT account_number, currency_code,
           unnest(generate_series(first_month, (SELECT max(booked_in) FROM booked), INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT account_number, currency_code, min(booked_in) AS first_month FROM booked GROUP BY ALL)
)
SELECT account_number, currency_code, month,
       sum(if(booked_in < month, delta, 0)) AS opening_balance,
       sum(if(booked_in = month AND side = 'credit', delta, 0)) AS paid_in,
       sum(if(booked_in = month AND side = 'debit', -delta, 0)) AS paid_out,
       sum(if(booked_in <= month, delta, 0)) AS closing_balance
FROM calendar JOIN booked USING (account_number, currency_code)
GROUP BY account_number, currency_code, month
