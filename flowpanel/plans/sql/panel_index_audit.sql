SELECT corridor_id, year, count(*) AS rows
FROM model_panel
GROUP BY corridor_id, year
HAVING count(*) > 1 OR corridor_id IS NULL OR year IS NULL
