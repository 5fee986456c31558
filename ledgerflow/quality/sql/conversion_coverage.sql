WITH amounts AS (
    SELECT transaction_dt::DATE AS day, currency_code, count(*) AS done_rows, sum(amount)::DECIMAL(38, 0) AS amount_sum
    FROM dds_operations
    WHERE status = 'done'
    GROUP BY ALL
),
counted AS (
    SELECT a.*, count(r.date_update) AS quotes
    FROM amounts a
    LEFT JOIN dds_currencies r
        ON r.date_update::DATE = a.day AND r.currency_code = a.currency_code AND r.currency_code_with = 420
    GROUP BY ALL
)
SELECT *, if(quotes = 0, done_rows, 0) AS dropped_rows, done_rows * greatest(quotes - 1, 0) AS extra_rows
FROM counted
