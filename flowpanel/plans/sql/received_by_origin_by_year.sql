, origin_sums AS (
    SELECT year, receiver_name, origin,
        CASE WHEN count(amount) = count(*) THEN sum(amount) END AS received
    FROM regional_panel
    GROUP BY year, receiver_name, origin
),
receiver_means AS (
    SELECT *,
        CASE WHEN count(received) OVER w = count(*) OVER w THEN avg(received) OVER w END AS receiver_mean
    FROM origin_sums
    WINDOW w AS (PARTITION BY year, receiver_name)
)
SELECT year, receiver_name, origin, received,
    CAST(dense_rank() OVER (PARTITION BY year ORDER BY receiver_mean ASC NULLS LAST, receiver_name) AS INTEGER) AS receiver_rank
FROM receiver_means
