SELECT count(*) AS row_count, count(DISTINCT date_update) AS days
FROM src_currencies
