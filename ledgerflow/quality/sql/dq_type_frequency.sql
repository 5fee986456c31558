SELECT transaction_type, count(*) AS row_count FROM src_transactions GROUP BY ALL ORDER BY row_count DESC
