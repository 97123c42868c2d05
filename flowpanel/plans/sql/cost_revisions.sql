, files AS (
    SELECT DISTINCT file_name, year, sender_code, receiver_code FROM clean_quotes
)
SELECT
    f.file_name, f.year, f.sender_code, f.receiver_code,
    count(*) FILTER (q.file_name < f.file_name) AS quotes_before,
    count(*) AS quotes_after,
    avg(q.total_cost_pct) FILTER (q.file_name < f.file_name) AS cost_before,
    avg(q.total_cost_pct) AS cost_after,
    avg(q.total_cost_pct) - avg(q.total_cost_pct) FILTER (q.file_name < f.file_name) AS change
FROM files f
JOIN clean_quotes q
    ON q.file_name <= f.file_name
   AND q.year IS NOT DISTINCT FROM f.year
   AND q.sender_code IS NOT DISTINCT FROM f.sender_code
   AND q.receiver_code IS NOT DISTINCT FROM f.receiver_code
GROUP BY ALL
