WITH flagged AS (
    SELECT *, (operation_id || account_number_from || account_number_to || currency_code || country || status
               || transaction_type || amount || transaction_dt) IS NULL AS has_null
    FROM stg_transactions
),
versions AS (SELECT * EXCLUDE (loaded_at), count(*) AS n FROM flagged GROUP BY ALL)
SELECT operation_id, transaction_dt, sum(n)::BIGINT AS row_count, count(*) AS versions,
       count(*) FILTER (NOT has_null AND account_number_from > 0) AS valid_versions,
       concat_ws(
           ',',
           if(count(DISTINCT [account_number_from]) > 1, 'account_number_from', NULL),
           if(count(DISTINCT [account_number_to]) > 1, 'account_number_to', NULL),
           if(count(DISTINCT [currency_code]) > 1, 'currency_code', NULL),
           if(count(DISTINCT [country]) > 1, 'country', NULL),
           if(count(DISTINCT [status]) > 1, 'status', NULL),
           if(count(DISTINCT [transaction_type]) > 1, 'transaction_type', NULL),
           if(count(DISTINCT [amount]) > 1, 'amount', NULL)
       ) AS differing_columns
FROM versions
WHERE transaction_dt IS NOT NULL
GROUP BY operation_id, transaction_dt
HAVING count(*) > 1
