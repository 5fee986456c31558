WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, source, text, count(*) OVER (PARTITION BY source) AS site_pages,
           CASE WHEN text <> '' THEN string_split(text, chr(10)) ELSE [] END AS lines
    FROM documents
),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT page, source, site_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM pages)
),
judged AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, content) AS line_pages FROM lines
),
kept AS (
    SELECT page, string_agg(line, chr(10) ORDER BY place) AS kept_text, count(*) AS n_kept
    FROM judged
    WHERE content = '' OR line_pages < 3 OR line_pages / site_pages <= 0.05
    GROUP BY page
)
SELECT doc_id, source, CASE WHEN text IS NOT NULL THEN coalesce(kept_text, '') END AS text,
       len(lines) AS n_lines, len(lines) - coalesce(n_kept, 0) AS n_removed_lines
FROM pages LEFT JOIN kept USING (page)
