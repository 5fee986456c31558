SELECT grain, date_trunc(grain, transaction_dt)::DATE AS start, currency_code,
       count(*), count(DISTINCT account_number_from)
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM dds_operations WHERE status = 'done')
GROUP BY grain, start, ROLLUP (currency_code)
