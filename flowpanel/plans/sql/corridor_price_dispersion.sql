, spread AS (
    SELECT
        year,
        sender_code,
        receiver_code,
        count(*) AS priced_quotes,
        min(total_cost_pct) AS min_total_cost_pct,
        max(total_cost_pct) AS max_total_cost_pct,
        avg(total_cost_pct) AS mean_total_cost_pct,
        CASE WHEN count(*) >= 2 THEN stddev_samp(total_cost_pct) END AS sd_total_cost_pct
    FROM clean_quotes
    WHERE total_cost_pct IS NOT NULL
    GROUP BY year, sender_code, receiver_code
)
SELECT
    year,
    sender_code,
    receiver_code,
    priced_quotes,
    min_total_cost_pct,
    max_total_cost_pct,
    mean_total_cost_pct,
    sd_total_cost_pct,
    CASE WHEN mean_total_cost_pct <> 0 THEN sd_total_cost_pct / mean_total_cost_pct END AS cv_total_cost_pct
FROM spread
