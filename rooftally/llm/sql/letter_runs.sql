-- Every maximal run of letters, with A-Z lower-cased.
SELECT
    doc_id,
    translate(
        unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'
    ) AS word
FROM documents
