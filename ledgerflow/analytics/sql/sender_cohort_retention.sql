WITH active AS (
    SELECT DISTINCT account_number_from, date_trunc('week', transaction_dt)::DATE AS week
    FROM dds_operations
    WHERE status = 'done'
),
cohorts AS (
    SELECT account_number_from, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM active
    GROUP BY account_number_from
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(*) AS active_senders, cohort_size,
       count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (account_number_from)
GROUP BY cohort_week, week, cohort_size
