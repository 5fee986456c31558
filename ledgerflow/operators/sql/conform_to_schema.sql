WITH checked AS (
    SELECT *, coalesce(
               CASE WHEN coalesce(operation_id, '') = '' THEN ['null_required', 'operation_id']
                    WHEN NOT regexp_full_match(operation_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
                        THEN ['bad_value', 'operation_id'] END,
               [
                   [if(length(text[1]) > 30, 'too_long', 'line_break'), text[2]]
                   FOR text IN [[country, 'country'], [status, 'status'], [transaction_type, 'transaction_type']]
                   IF length(text[1]) > 30 OR regexp_matches(text[1], '[\r\n]')
               ][1]
           ) AS fault
    FROM src_transactions
)
SELECT * EXCLUDE (fault) REPLACE (
           if(fault[2] = 'operation_id', NULL, lower(operation_id)) AS operation_id,
           nullif(country, '') AS country,
           nullif(status, '') AS status,
           nullif(transaction_type, '') AS transaction_type,
           date_trunc('millisecond', transaction_dt + INTERVAL 500 MICROSECOND) AS transaction_dt
       ),
       fault[1] AS reason, fault[2] AS column_name
FROM checked
