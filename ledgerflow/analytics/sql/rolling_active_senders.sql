WITH active AS (SELECT DISTINCT account_number_from, transaction_dt::DATE AS paid_on FROM dds_operations WHERE status = 'done'),
reach AS (SELECT *, unnest(range(30))::INTEGER AS age FROM active)
SELECT paid_on + age AS day,
       count(DISTINCT account_number_from) FILTER (age < 1) AS senders_1d,
       count(DISTINCT account_number_from) FILTER (age < 7) AS senders_7d,
       count(DISTINCT account_number_from) AS senders_30d
FROM reach
WHERE paid_on + age <= (SELECT max(paid_on) FROM active)
GROUP BY ALL
