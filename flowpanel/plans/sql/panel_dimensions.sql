, entity_rows AS (
    SELECT corridor_id, count(*) AS r, count(DISTINCT year) AS p, count(year) AS t
    FROM model_panel
    WHERE corridor_id IS NOT NULL
    GROUP BY corridor_id
)
SELECT
    CAST(count(*) AS BIGINT) AS n_entities,
    CAST(min(r) AS BIGINT) AS min_periods,
    CAST(max(r) AS BIGINT) AS max_periods,
    CAST((SELECT count(*) FROM model_panel) AS BIGINT) AS n_rows,
    CAST((SELECT count(DISTINCT year) FROM model_panel) AS BIGINT) AS n_years,
    coalesce(
        min(p) = (SELECT count(DISTINCT year) FROM model_panel)
        AND min(r) = (SELECT count(DISTINCT year) FROM model_panel)
        AND max(r) = (SELECT count(DISTINCT year) FROM model_panel)
        AND bool_and(r = t),
        false
    ) AS balanced
FROM entity_rows
