WITH lines AS (
    SELECT *, (dense_rank() OVER (PARTITION BY file_name ORDER BY received_at))::INTEGER AS delivery_number
    FROM transaction_lines
),
kept AS (
    SELECT file_name, delivery_number, count(*) AS kept_lines
    FROM (
        SELECT file_name, delivery_number, line FROM lines
        INTERSECT ALL
        SELECT file_name, delivery_number + 1, line FROM lines
    )
    GROUP BY ALL
),
deliveries AS (SELECT file_name, received_at, delivery_number, count(*) AS line_count FROM lines GROUP BY ALL)
SELECT deliveries.*,
       (received_at::DATE - try_cast(regexp_extract(file_name, '_(\d{4}-\d\d-\d\d)\.csv$', 1) AS DATE) - 1)::INTEGER
           AS days_late,
       line_count - coalesce(kept_lines, 0) AS added_lines,
       lag(line_count, 1, 0) OVER (PARTITION BY file_name ORDER BY received_at) - coalesce(kept_lines, 0)
           AS removed_lines
FROM deliveries LEFT JOIN kept USING (file_name, delivery_number)
