WITH RECURSIVE transfers AS (
    SELECT account_number_from AS sender, account_number_to AS recipient, transaction_dt
    FROM dds_operations
    WHERE status = 'done' AND transaction_type = 'transfer' AND account_number_from <> account_number_to
),
links AS (SELECT sender AS a, recipient AS b FROM transfers UNION SELECT recipient, sender FROM transfers),
labels (account_number, component) USING KEY (account_number) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT links.b, min(changed.component)
    FROM labels changed
    JOIN links ON links.a = changed.account_number
    JOIN recurring.labels known ON known.account_number = links.b
    WHERE changed.component < known.component
    GROUP BY links.b
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM labels
