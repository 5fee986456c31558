SELECT count(*) AS row_count,
       sum(coalesce(account_number_from < 0, false)::INTEGER)::BIGINT AS test_count,
       100 * test_count / row_count AS share_
FROM src_transactions
