WITH staged_rates AS (
    SELECT date_trunc('second', date_update + INTERVAL 500 MILLISECOND) AS date_update,
           currency_code, currency_code_with, try_cast(round(currency_with_div, 3) AS DECIMAL(5, 3)) AS currency_with_div
    FROM src_currencies s
    WHERE s.date_update >= DATE '2022-10-01' AND coalesce(abs(round(s.currency_with_div, 3)) < 100, true)
)
SELECT row_number() OVER (ORDER BY currency_with_div, currency_code, currency_code_with, date_update) AS id, *
FROM staged_rates
