WITH flagged AS (
    SELECT *, (operation_id || account_number_from || account_number_to || currency_code || country || status
               || transaction_type || amount || transaction_dt) IS NULL AS has_null
    FROM src_transactions
)
SELECT transaction_type, count(*) AS row_count, count(*) FILTER (account_number_from < 0) AS test_count,
       count(*) FILTER (has_null) AS incomplete_count, 100 * test_count / row_count AS test_share,
       max(transaction_dt) AS latest_transaction_dt
FROM flagged
GROUP BY transaction_type
