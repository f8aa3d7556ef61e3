-- Each document's smallest reachable id, over all pairs whose 5-word shingles overlap by 75%.
WITH RECURSIVE split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest(list_transform(
            range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' ')
        )) AS shingle
    FROM split
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT mine.doc_id AS one, theirs.doc_id AS other
    FROM sized AS mine
    JOIN sized AS theirs ON mine.shingle = theirs.shingle AND mine.doc_id <> theirs.doc_id
    GROUP BY one, other, mine.size, theirs.size
    HAVING 100 * count(*) >= 75 * (mine.size + theirs.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT
    doc_id,
    coalesce(any_value(size), 0) AS n_shingles,
    min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM reachable
LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
