, dated AS (
    SELECT row_number() OVER () AS id, * FROM flows
    WHERE receiver_code IN (SELECT country_code FROM region_members)
),
known AS (
    SELECT d.id, c.year, c.total_cost_pct, row_number() OVER (PARTITION BY d.id ORDER BY c.year DESC) AS place
    FROM dated d
    JOIN annual_costs c
        ON c.sender_code = d.sender_code AND c.receiver_code = d.receiver_code AND c.year <= d.year
    WHERE c.total_cost_pct IS NOT NULL
)
SELECT
    d.sender_name, d.sender_code, d.receiver_name, d.receiver_code, d.year, d.amount,
    k.total_cost_pct, k.year AS cost_year, d.year - k.year AS cost_age
FROM dated d
LEFT JOIN known k ON k.id = d.id AND k.place = 1
