SELECT origin, year, coalesce(sum(amount), 0.0) AS received
FROM regional_panel
GROUP BY origin, year
