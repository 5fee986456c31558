SELECT DISTINCT ON (currency_code, currency_code_with, date_update) *
FROM stg_currencies
ORDER BY id
