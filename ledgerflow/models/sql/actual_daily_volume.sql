WITH done AS (SELECT *, transaction_dt::DATE AS day FROM dds_operations WHERE status = 'done')
SELECT currency_code, day, count(amount) AS actual
FROM (
    SELECT DISTINCT currency_code, DATE '2022-12-18' + unnest(range(14))::INTEGER AS day
    FROM done WHERE done.day BETWEEN DATE '2022-10-01' AND DATE '2022-12-17'
)
LEFT JOIN done USING (currency_code, day) GROUP BY ALL
