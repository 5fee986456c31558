WITH RECURSIVE amounts AS (
    SELECT transaction_dt::DATE AS day, currency_code, count(*) AS done_rows, sum(amount)::DECIMAL(38, 0) AS amount_sum
    FROM dds_operations
    WHERE status = 'done'
    GROUP BY ALL
),
links AS (
    SELECT date_update::DATE AS day, currency_code, currency_code_with, arg_max(currency_with_div, date_update) AS rate
    FROM dds_currencies
    GROUP BY ALL
    HAVING rate > 0
),
routes (day, currency_code, codes, rate) USING KEY (day, currency_code) AS (
    SELECT DISTINCT day, 420, [420], 1::DOUBLE FROM amounts
    UNION ALL
    SELECT l.day, l.currency_code, min([l.currency_code] || r.codes), arg_min(l.rate::DOUBLE * r.rate, r.currency_code)
    FROM routes r
    JOIN links l ON l.day = r.day AND l.currency_code_with = r.currency_code
    ANTI JOIN recurring.routes known ON known.day = l.day AND known.currency_code = l.currency_code
    GROUP BY l.day, l.currency_code
)
SELECT day, currency_code, done_rows, (len(codes) - 1)::INTEGER AS hops, array_to_string(codes, '>') AS route, rate,
       amount_sum::DOUBLE * rate AS amount_total
FROM amounts LEFT JOIN routes USING (day, currency_code)
