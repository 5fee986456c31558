WITH flagged AS (
    SELECT *, (operation_id || account_number_from || account_number_to || currency_code || country || status
               || transaction_type || amount || transaction_dt) IS NULL AS has_null
    FROM src_transactions
),
payment_days AS (
    SELECT transaction_dt::DATE AS day, count(*) AS row_count, count(*) FILTER (account_number_from < 0) AS test_count,
           count(*) FILTER (has_null) AS incomplete_count, count(*) - count(DISTINCT s) AS repeat_count
    FROM flagged s
    GROUP BY day
),
rate_days AS (
    SELECT date_update::DATE AS day, count(*) AS rate_count,
           count(DISTINCT currency_code) FILTER (currency_code_with = 420 AND currency_with_div IS NOT NULL)
               AS quoted_currencies
    FROM src_currencies
    GROUP BY day
),
calendar AS (
    SELECT unnest(generate_series(DATE '2022-10-01', max(day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT day FROM payment_days UNION SELECT day FROM rate_days)
)
SELECT day, coalesce(COLUMNS(* EXCLUDE (day)), 0)
FROM (FROM calendar LEFT JOIN payment_days USING (day) LEFT JOIN rate_days USING (day))
