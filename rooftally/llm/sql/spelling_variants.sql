-- The spelling variants among the words of the documents.
WITH occurrences AS (
    ${letter_runs}
)
SELECT * FROM (
    ${variants_of_occurrences}
)
