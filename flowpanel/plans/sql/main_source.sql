, origin_sums AS (
    SELECT receiver_name, origin, sum(amount) AS amount
    FROM regional_panel
    WHERE amount IS NOT NULL AND year = 2017
    GROUP BY receiver_name, origin
),
by_receiver AS (
    SELECT receiver_name,
        max(CASE WHEN origin = 'Sub-Saharan Africa' THEN amount END) AS from_region,
        max(CASE WHEN origin = 'Rest of the World' THEN amount END) AS from_rest
    FROM origin_sums
    GROUP BY receiver_name
),
labelled AS (
    SELECT *,
        from_region + from_rest AS total,
        CASE WHEN from_region > from_rest THEN 'SSA' WHEN from_region <= from_rest THEN 'ROW' END AS main_source
    FROM by_receiver
)
SELECT receiver_name, from_region, from_rest, total, main_source,
    CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, receiver_name) AS INTEGER) AS position
FROM labelled
