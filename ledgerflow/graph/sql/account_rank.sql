WITH RECURSIVE links AS (
    SELECT account_number_from AS sender, account_number_to AS recipient,
           count(*) / sum(count(*)) OVER (PARTITION BY account_number_from) AS share
    FROM dds_operations
    WHERE status = 'done' AND account_number_from <> account_number_to
    GROUP BY account_number_from, account_number_to
),
accounts AS (
    SELECT account_number, count(*) OVER () AS n
    FROM (SELECT sender AS account_number FROM links UNION SELECT recipient FROM links)
),
scores (step, account_number, score) AS (
    SELECT 0, account_number, 1 / n FROM accounts
    UNION ALL
    SELECT s.step + 1, s.account_number,
           0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(paying.sender IS NULL, s.score, 0)) OVER () / n)
    FROM scores s
    JOIN accounts USING (account_number)
    LEFT JOIN (SELECT DISTINCT sender FROM links) paying ON paying.sender = s.account_number
    LEFT JOIN (
        SELECT recipient, sum(score * share) AS inflow FROM scores JOIN links ON sender = account_number GROUP BY ALL
    ) ON recipient = s.account_number
    WHERE s.step < 20
)
SELECT account_number, score, (SELECT count(*) FROM links WHERE recipient = account_number) AS payers
FROM scores
WHERE step = 20
