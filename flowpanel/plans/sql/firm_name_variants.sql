, names AS (
    SELECT
        firm_name,
        trim(regexp_replace(lower(firm_name), '\s+', ' ', 'g')) AS name,
        count(*) AS quotes
    FROM price_quotes
    GROUP BY ALL
)
SELECT
    a.firm_name AS name_a,
    b.firm_name AS name_b,
    levenshtein(a.name, b.name) AS edits,
    a.quotes AS quotes_a,
    b.quotes AS quotes_b
FROM names a
JOIN names b ON a.firm_name < b.firm_name
WHERE levenshtein(a.name, b.name) <= greatest(length(a.name), length(b.name)) // 10
