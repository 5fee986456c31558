WITH rules (rule_host, rule_path, rule_verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
parsed AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, rule,
       CASE WHEN rule IS NOT NULL THEN rule_verdict
            WHEN regexp_matches(
                host, '(^|\.)(ads-track|adult-x|casino-win|cheap-pills|free-bets|spam-farm)\.example\.(com|net|org)$'
            ) THEN 'block'
            ELSE 'allow' END AS verdict
FROM parsed LEFT JOIN LATERAL (
    SELECT rule_host || rule_path AS rule, rule_verdict
    FROM rules
    WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    ORDER BY length(rule) DESC
    LIMIT 1
) ON true
