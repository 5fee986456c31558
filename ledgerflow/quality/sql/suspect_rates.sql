WITH amounts AS (
    SELECT transaction_dt::DATE AS day, currency_code, count(*) AS done_rows, sum(amount)::DECIMAL(38, 0) AS amount_sum
    FROM dds_operations
    WHERE status = 'done'
    GROUP BY ALL
),
quotes AS (
    SELECT q.currency_code, q.date_update, q.currency_with_div,
           lag(q.currency_with_div) OVER (PARTITION BY q.currency_code ORDER BY q.date_update) AS previous_rate,
           back.currency_with_div AS opposite_rate
    FROM dds_currencies q
    LEFT JOIN dds_currencies back
        ON back.currency_code = 420 AND back.currency_code_with = q.currency_code AND back.date_update = q.date_update
    WHERE q.currency_code_with = 420
)
SELECT q.*,
       coalesce(10 * abs(currency_with_div - previous_rate) > abs(previous_rate), false) AS jumped,
       coalesce(abs(currency_with_div * opposite_rate - 1) > 0.1, false) AS contradicted,
       coalesce(a.done_rows, 0) AS done_rows,
       coalesce(a.amount_sum * currency_with_div, 0)::DECIMAL(38, 3) AS amount_at_stake
FROM quotes q LEFT JOIN amounts a ON a.day = q.date_update::DATE AND a.currency_code = q.currency_code
WHERE jumped OR contradicted
