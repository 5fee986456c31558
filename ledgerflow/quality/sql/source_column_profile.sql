WITH names AS (SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE src_transactions)),
counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM src_transactions) ON COLUMNS(*) INTO NAME column_name VALUE value)
    GROUP BY ALL
)
SELECT column_name,
       (SELECT count(*) FROM src_transactions) AS row_count,
       ((SELECT count(*) FROM src_transactions) - coalesce(sum(n), 0))::BIGINT AS null_count,
       count(value) AS distinct_count,
       coalesce(max(n), 0) AS top_count,
       (max(length(value)) FILTER (is_text))::INTEGER AS max_length
FROM names LEFT JOIN counts USING (column_name)
GROUP BY column_name
