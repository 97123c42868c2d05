SELECT
    receiver_name,
    count(*) AS flow_rows,
    CAST(count(DISTINCT year) AS INTEGER) AS years,
    coalesce(sum(amount), 0.0) AS amount_total
FROM flows
WHERE receiver_code IS NULL
GROUP BY receiver_name
