WITH replacements AS (
    SELECT DISTINCT ON (currency_code, currency_code_with, date_update)
           currency_code, currency_code_with, date_update, currency_with_div AS replacement
    FROM stg_currencies
    WHERE currency_with_div IS NOT NULL
    ORDER BY id DESC
),
rates AS (
    SELECT *, coalesce(replacement, currency_with_div) AS new_rate
    FROM dds_currencies LEFT JOIN replacements USING (currency_code, currency_code_with, date_update)
),
pairs AS (
    SELECT o.*, o.transaction_dt::DATE AS day, r.date_update AS rate_time, r.currency_with_div,
           o.amount::DECIMAL(21, 0) * r.currency_with_div AS value, r.new_rate
    FROM dds_operations o
    JOIN rates r ON (r.currency_code, r.date_update::DATE) = (o.currency_code, o.transaction_dt::DATE)
    WHERE o.status = 'done' AND r.currency_code_with = 420
)
SELECT day AS date_update, currency_code AS currency_from,
       count(*) FILTER (new_rate <> currency_with_div) AS corrected_pairs,
       sum(value) AS old_total, sum(amount::DECIMAL(21, 0) * new_rate) AS new_total, new_total - old_total AS difference
FROM pairs
GROUP BY day, currency_code
HAVING corrected_pairs > 0
