WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc,
           unnest([array_to_string(words[place:place + 4], ' ') FOR place IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split
    WHERE len(words) > 0
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc) AS size FROM shingles
),
links AS MATERIALIZED (
    SELECT a.doc, b.doc AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc <> b.doc
    GROUP BY a.doc, b.doc, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached (doc, member) AS (
    SELECT doc, doc_id FROM split
    UNION
    SELECT other, member FROM reached JOIN links USING (doc)
)
SELECT doc_id,
       (SELECT min(member) FROM reached WHERE reached.doc = split.doc) AS class_id,
       (SELECT count(*) FROM links WHERE links.doc = split.doc) AS n_links
FROM split
