SELECT year, origin, avg(mobile_share) AS mobile_share
FROM regional_panel
WHERE mobile_share IS NOT NULL AND year IS NOT NULL AND origin IS NOT NULL
GROUP BY year, origin
