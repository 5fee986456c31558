WITH payments AS (
    SELECT *, EXISTS (
               FROM dds_operations later
               WHERE later.operation_id = o.operation_id AND later.status = 'reversed'
                 AND later.transaction_dt > o.transaction_dt
           ) AS reversed
    FROM dds_operations o WHERE status = 'done'
    QUALIFY transaction_dt = min(transaction_dt) OVER (PARTITION BY operation_id)
),
closing_rates AS (
    SELECT date_update::DATE AS day, currency_code, arg_max(currency_with_div, date_update) AS rate
    FROM dds_currencies WHERE currency_code_with = 420 GROUP BY ALL
)
SELECT day, currency_code, count(*) AS payments, count(*) FILTER (reversed) AS reversed_payments,
       sum(amount)::DECIMAL(38, 0) AS gross_amount, sum(if(reversed, 0, amount))::DECIMAL(38, 0) AS net_amount,
       net_amount * any_value(rate) AS net_converted
FROM (SELECT *, transaction_dt::DATE AS day FROM payments)
LEFT JOIN closing_rates USING (day, currency_code)
GROUP BY day, currency_code
