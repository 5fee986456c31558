WITH clean_rates AS (
    SELECT DISTINCT ON (currency_code, currency_code_with, date_update) *
    FROM stg_currencies
    WHERE COLUMNS(*) IS NOT NULL
    ORDER BY id
),
rates AS (
    FROM dds_currencies
    UNION ALL
    FROM clean_rates ANTI JOIN dds_currencies USING (currency_code, currency_code_with, date_update)
)
FROM rates
