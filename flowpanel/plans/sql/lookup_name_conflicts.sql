SELECT receiver_name, list_sort(list(DISTINCT receiver_code)) AS codes
FROM lookup
WHERE receiver_code IS NOT NULL
GROUP BY receiver_name
HAVING count(DISTINCT receiver_code) >= 2
