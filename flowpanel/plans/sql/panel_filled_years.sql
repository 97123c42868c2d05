, known_stock AS (
    SELECT sender_name, sender_code, receiver_name, year, avg(migrant_stock) AS v
    FROM stock WHERE migrant_stock IS NOT NULL GROUP BY ALL
),
known_ownership AS (
    SELECT country_code, year, avg(account_ownership) AS v
    FROM indicators WHERE account_ownership IS NOT NULL AND NOT isnan(account_ownership) GROUP BY ALL
),
bounds AS (
    SELECT
        f.*,
        (SELECT max(year) FROM known_stock s WHERE s.sender_name = f.sender_name
            AND s.sender_code = f.sender_code AND s.receiver_name = f.receiver_name AND s.year <= f.year) AS s0,
        (SELECT min(year) FROM known_stock s WHERE s.sender_name = f.sender_name
            AND s.sender_code = f.sender_code AND s.receiver_name = f.receiver_name AND s.year >= f.year) AS s1,
        (SELECT max(year) FROM known_ownership o WHERE o.country_code = f.sender_code AND o.year <= f.year) AS o0,
        (SELECT min(year) FROM known_ownership o WHERE o.country_code = f.sender_code AND o.year >= f.year) AS o1
    FROM flows f
    WHERE f.receiver_code IN (SELECT country_code FROM region_members)
)
SELECT
    b.sender_name, b.sender_code, b.receiver_name, b.receiver_code, b.year, b.amount,
    CASE WHEN s0 = s1 THEN sa.v ELSE sa.v + (sb.v - sa.v) * (b.year - s0) / (s1 - s0) END AS migrant_stock,
    coalesce(s0 < s1, false) AS stock_filled,
    CASE WHEN o0 = o1 THEN oa.v ELSE oa.v + (ob.v - oa.v) * (b.year - o0) / (o1 - o0) END AS account_ownership,
    coalesce(o0 < o1, false) AS ownership_filled
FROM bounds b
LEFT JOIN known_stock sa ON sa.sender_name = b.sender_name AND sa.sender_code = b.sender_code
    AND sa.receiver_name = b.receiver_name AND sa.year = s0
LEFT JOIN known_stock sb ON sb.sender_name = b.sender_name AND sb.sender_code = b.sender_code
    AND sb.receiver_name = b.receiver_name AND sb.year = s1
LEFT JOIN known_ownership oa ON oa.country_code = b.sender_code AND oa.year = o0
LEFT JOIN known_ownership ob ON ob.country_code = b.sender_code AND ob.year = o1
