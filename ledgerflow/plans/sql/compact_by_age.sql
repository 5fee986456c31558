SELECT *,
       CASE WHEN date_diff('year', transaction_dt::DATE, DATE '2023-02-01') >= 2 THEN 'year'
            WHEN date_diff('month', transaction_dt::DATE, DATE '2023-02-01') >= 3 THEN 'month'
            ELSE 'day' END AS tier,
       date_trunc(tier, transaction_dt)::DATE AS period
FROM dds_operations
