WITH calendar AS (
    SELECT currency_code, currency_code_with, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM (
        SELECT currency_code, currency_code_with,
               min(date_update)::DATE AS first_day, (max(max(date_update)) OVER ())::DATE AS last_day
        FROM dds_currencies
        GROUP BY currency_code, currency_code_with
    )
)
SELECT currency_code, currency_code_with, day, arg_max(currency_with_div, date_update) AS currency_with_div,
       count(*) FILTER (date_update::DATE = day) AS quotes, (day - max(date_update)::DATE)::INTEGER AS age_days
FROM calendar JOIN dds_currencies USING (currency_code, currency_code_with)
WHERE date_update::DATE <= day
GROUP BY currency_code, currency_code_with, day
