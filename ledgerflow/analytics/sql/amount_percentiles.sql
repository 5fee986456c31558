WITH sorted AS (
    SELECT currency_code, transaction_type, count(*) AS n, list(amount ORDER BY amount) AS amounts
    FROM dds_operations
    WHERE status = 'done'
    GROUP BY ALL
)
SELECT currency_code, transaction_type, n AS row_count, amounts[1] AS min_amount,
       amounts[(50 * n + 99) // 100] AS p50, amounts[(90 * n + 99) // 100] AS p90, amounts[(99 * n + 99) // 100] AS p99,
       amounts[n] AS max_amount
FROM sorted
