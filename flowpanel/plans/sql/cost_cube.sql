, quotes AS (
    SELECT
        q.*,
        CASE WHEN q.sender_code IN (SELECT country_code FROM region_members)
            THEN 'Sub-Saharan Africa' ELSE 'Rest of the World' END AS origin
    FROM clean_quotes q
    WHERE q.receiver_code IN (SELECT country_code FROM region_members)
)
SELECT
    concat_ws(',',
        CASE WHEN grouping(year) = 0 THEN 'year' END,
        CASE WHEN grouping(origin) = 0 THEN 'origin' END,
        CASE WHEN grouping(access_category) = 0 THEN 'access_category' END,
        CASE WHEN grouping(firm_type) = 0 THEN 'firm_type' END) AS grouped_by,
    year, origin, access_category, firm_type,
    count(*) AS quotes,
    count(total_cost_pct) AS priced_quotes,
    count(DISTINCT coalesce(sender_code, '?') || '>' || receiver_code) AS corridors,
    avg(total_cost_pct) AS mean_cost_pct
FROM quotes
GROUP BY CUBE (year, origin, access_category, firm_type)
