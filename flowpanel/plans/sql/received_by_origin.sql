, origin_sums AS (
    SELECT receiver_name, origin,
        CASE WHEN count(amount) = count(*) THEN sum(amount) END AS received
    FROM regional_panel
    WHERE year = 2017
    GROUP BY receiver_name, origin
),
receiver_means AS (
    SELECT *,
        CASE WHEN count(received) OVER w = count(*) OVER w THEN avg(received) OVER w END AS receiver_mean
    FROM origin_sums
    WINDOW w AS (PARTITION BY receiver_name)
)
SELECT receiver_name, origin, received,
    CAST(dense_rank() OVER (ORDER BY receiver_mean ASC NULLS LAST, receiver_name) AS INTEGER) AS receiver_rank
FROM receiver_means
