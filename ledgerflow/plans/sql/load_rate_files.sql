WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line || ';', '(?:("(?:[^"]|"")*"|[^;"][^;]*|);)+') THEN [
               nullif(CASE WHEN part[1] = '"' THEN replace(part[2:-2], '""', '"') ELSE part END, '')
               FOR part IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;"][^;]*|);', 1)
           ] END AS f
    FROM currency_lines
),
typed AS (
    SELECT f,
           date_trunc('second', INTERVAL 500 MILLISECOND + try_cast(
               regexp_extract(f[1], '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$') AS TIMESTAMP
           )) AS date_update,
           try_cast(regexp_extract(f[2], '^(-?[0-9]+)(\.0)?$', 1) AS INTEGER) AS currency_code,
           try_cast(regexp_extract(f[3], '^(-?[0-9]+)(\.0)?$', 1) AS INTEGER) AS currency_code_with,
           try_cast(regexp_extract(f[4], '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(5, 3)) AS currency_with_div
    FROM split
    WHERE len(f) = 4
)
FROM stg_currencies
UNION ALL
SELECT (SELECT greatest(max(id), 0) FROM stg_currencies)
       + row_number() OVER (ORDER BY currency_with_div, currency_code, currency_code_with, date_update),
       * EXCLUDE (f)
FROM typed
WHERE (f[1] IS NULL) = (date_update IS NULL) AND (f[2] IS NULL) = (currency_code IS NULL)
  AND (f[3] IS NULL) = (currency_code_with IS NULL) AND (f[4] IS NULL) = (currency_with_div IS NULL)
