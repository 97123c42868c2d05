, priced AS (
    SELECT f.year, f.receiver_code, f.sender_code, f.amount,
        CASE WHEN f.amount IS NOT NULL THEN c.total_cost_pct END AS cost
    FROM flows f
    LEFT JOIN annual_costs c
        ON f.sender_code = c.sender_code AND f.receiver_code = c.receiver_code AND f.year = c.year
    WHERE f.receiver_code IN (SELECT country_code FROM region_members)
)
SELECT
    year,
    receiver_code,
    coalesce(sum(amount), 0.0) AS received,
    coalesce(sum(amount) FILTER (cost IS NOT NULL), 0.0) AS priced_amount,
    coalesce(sum(amount * cost / 100), 0.0) AS cost_paid,
    CASE WHEN sum(amount) FILTER (cost IS NOT NULL) <> 0
        THEN 100 * sum(amount * cost / 100) / sum(amount) FILTER (cost IS NOT NULL) END AS weighted_cost_pct,
    avg(cost) AS simple_cost_pct,
    count(DISTINCT sender_code) FILTER (cost IS NOT NULL) AS priced_corridors
FROM priced
GROUP BY year, receiver_code
