, origin_sums AS (
    SELECT receiver_name, origin,
        coalesce(sum(amount), 0.0) AS received,
        avg(gdp_receiver) AS gdp
    FROM regional_panel
    WHERE year = 2017
    GROUP BY receiver_name, origin
),
shares AS (
    SELECT *, CASE WHEN gdp <> 0 THEN received * 1000000.0 / gdp END AS share
    FROM origin_sums
),
receiver_means AS (
    SELECT *, avg(share) OVER (PARTITION BY receiver_name) AS receiver_mean
    FROM shares
    WHERE share IS NOT NULL
)
SELECT receiver_name, origin, received, gdp, share,
    CAST(dense_rank() OVER (ORDER BY receiver_mean ASC NULLS LAST, receiver_name) AS INTEGER) AS receiver_rank
FROM receiver_means
