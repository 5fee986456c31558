SELECT column_name, spelling, count(*) AS row_count,
       first(spelling) OVER word AS usual_spelling, first(count(*)) OVER word AS usual_rows
FROM (UNPIVOT dds_operations ON country, status, transaction_type INTO NAME column_name VALUE spelling)
GROUP BY column_name, spelling
WINDOW word AS (PARTITION BY column_name, lower(trim(spelling, ' ')) ORDER BY count(*) DESC, spelling DESC)
QUALIFY spelling <> usual_spelling
