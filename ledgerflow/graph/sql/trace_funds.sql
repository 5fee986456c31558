WITH RECURSIVE transfers AS (
    SELECT account_number_from AS sender, account_number_to AS recipient, transaction_dt
    FROM dds_operations
    WHERE status = 'done' AND transaction_type = 'transfer' AND account_number_from <> account_number_to
),
flags AS (
    SELECT account_number_from AS account_number, min(transaction_dt) AS flagged_at
    FROM dds_operations
    WHERE status = 'blocked' AND transaction_type = 'cash_out'
    GROUP BY ALL
),
reached (account_number, exposed_at, reached_from) AS (
    SELECT account_number, flagged_at, NULL::BIGINT FROM flags
    UNION
    SELECT recipient, transaction_dt, sender
    FROM reached JOIN transfers ON sender = account_number AND transaction_dt > exposed_at
)
SELECT DISTINCT ON (account_number) account_number, exposed_at, flagged_at, reached_from
FROM reached LEFT JOIN flags USING (account_number)
ORDER BY exposed_at, reached_from NULLS FIRST
