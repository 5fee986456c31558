WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line || ';', '(?:("(?:[^"]|"")*"|[^;"][^;]*|);)+') THEN [
               nullif(CASE WHEN part[1] = '"' THEN replace(part[2:-2], '""', '"') ELSE part END, '')
               FOR part IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;"][^;]*|);', 1)
           ] END AS f
    FROM transaction_lines
),
typed AS (
    SELECT *,
           lower(f[1]) AS operation_id,
           try_cast(regexp_extract(f[2], '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS account_number_from,
           try_cast(regexp_extract(f[3], '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS account_number_to,
           try_cast(regexp_extract(f[4], '^(-?[0-9]+)(\.0)?$', 1) AS INTEGER) AS currency_code,
           f[5] AS country, f[6] AS status, f[7] AS transaction_type,
           try_cast(regexp_extract(f[8], '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS amount,
           date_trunc('millisecond', INTERVAL 500 MICROSECOND + try_cast(
               regexp_extract(f[9], '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$') AS TIMESTAMP
           )) AS transaction_dt
    FROM split
),
checked AS (
    SELECT *, CASE
               WHEN len(f) IS DISTINCT FROM 9 THEN ['field_count', NULL]
               WHEN f[1] IS NULL THEN ['null_required', 'operation_id']
               WHEN NOT regexp_full_match(f[1], '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
                   THEN ['bad_value', 'operation_id']
               WHEN f[2] IS NOT NULL AND account_number_from IS NULL THEN ['bad_value', 'account_number_from']
               WHEN f[3] IS NOT NULL AND account_number_to IS NULL THEN ['bad_value', 'account_number_to']
               WHEN f[4] IS NOT NULL AND currency_code IS NULL THEN ['bad_value', 'currency_code']
               WHEN length(country) > 30 THEN ['too_long', 'country']
               WHEN length(status) > 30 THEN ['too_long', 'status']
               WHEN length(transaction_type) > 30 THEN ['too_long', 'transaction_type']
               WHEN f[8] IS NOT NULL AND amount IS NULL THEN ['bad_value', 'amount']
               WHEN f[9] IS NOT NULL AND transaction_dt IS NULL THEN ['bad_value', 'transaction_dt']
           END AS fault
    FROM typed
)
SELECT operation_id,
       account_number_from, account_number_to, currency_code, country, status, transaction_type, amount,
       transaction_dt
FROM checked
WHERE fault IS NULL
