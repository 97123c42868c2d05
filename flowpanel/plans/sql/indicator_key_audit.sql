, key_rows AS (
    SELECT country_code, indicator_name, count(*) AS rows
    FROM indicator_rows
    GROUP BY country_code, indicator_name
    HAVING count(*) >= 2
),
key_distinct AS (
    SELECT country_code, indicator_name, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM indicator_rows)
    GROUP BY country_code, indicator_name
)
SELECT r.country_code, r.indicator_name, r.rows, d.distinct_rows
FROM key_rows r
JOIN key_distinct d
  ON r.country_code IS NOT DISTINCT FROM d.country_code
 AND r.indicator_name IS NOT DISTINCT FROM d.indicator_name
