, valid AS (
    SELECT DISTINCT 'code' AS kind, receiver_code AS valid FROM lookup WHERE receiver_code IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'name', receiver_name FROM lookup WHERE receiver_name IS NOT NULL
),
used AS (
    SELECT 'source_code' AS field, 'code' AS kind, source_code AS value FROM price_quotes
    UNION ALL
    SELECT 'destination_code', 'code', destination_code FROM price_quotes
    UNION ALL
    SELECT 'receiver_header', 'name', receiver_name FROM edges WHERE edges.kind = 'remittance'
),
counted AS (
    SELECT field, kind, value, count(*) AS rows
    FROM used
    WHERE value IS NOT NULL AND (kind, value) NOT IN (SELECT (kind, valid) FROM valid)
    GROUP BY ALL
)
SELECT
    c.field, c.value, any_value(c.rows) AS rows,
    CASE WHEN count(v.valid) = 1 THEN min(v.valid) END AS repaired
FROM counted c
LEFT JOIN valid v
    ON v.kind = c.kind
   AND lower(trim(v.valid, chr(32) || chr(9) || chr(10) || chr(13) || chr(160)))
     = lower(trim(c.value, chr(32) || chr(9) || chr(10) || chr(13) || chr(160)))
GROUP BY c.field, c.value
