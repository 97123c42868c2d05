SELECT
    file_name,
    count(*) AS cells,
    count(*) FILTER (WHERE regexp_full_match(trim(cell_text), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS numeric_cells,
    count(*) FILTER (WHERE trim(cell_text) IN ('-', '', 'NULL')) AS token_cells,
    count(*) FILTER (WHERE cell_text IS NULL) AS null_cells,
    count(*) FILTER (
        WHERE cell_text IS NOT NULL
          AND NOT regexp_full_match(trim(cell_text), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND trim(cell_text) NOT IN ('-', '', 'NULL')
    ) AS bad_cells,
    count(DISTINCT CASE WHEN sender_code IS NULL THEN sheet_row END) AS rows_without_code
FROM matrix_cells
GROUP BY file_name
