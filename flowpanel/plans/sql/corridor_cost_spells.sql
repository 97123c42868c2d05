, costs AS (
    SELECT
        source_code, destination_code,
        CAST(substr(period, 1, 4) AS INTEGER) * 4 + CAST(substr(period, 6, 1) AS INTEGER) - 1 AS number,
        avg(cc2_total_cost_pct) AS cost
    FROM price_quotes
    WHERE regexp_full_match(period, '[0-9]{4}_[1-4]Q')
      AND cc2_total_cost_pct IS NOT NULL AND NOT isnan(cc2_total_cost_pct)
    GROUP BY ALL
),
marked AS (
    SELECT *, cost > avg(cost) OVER (PARTITION BY number) + 1e-12 AS dear FROM costs
),
starts AS (
    SELECT
        *,
        (lag(number) OVER corridor IS DISTINCT FROM number - 1 OR lag(dear) OVER corridor <> dear)::INTEGER AS starts
    FROM marked
    WINDOW corridor AS (PARTITION BY source_code, destination_code ORDER BY number)
),
spells AS (
    SELECT *, sum(starts) OVER (PARTITION BY source_code, destination_code ORDER BY number) AS spell FROM starts
)
SELECT
    source_code AS sender_code,
    destination_code AS receiver_code,
    min(number) // 4 AS first_year,
    min(number) % 4 + 1 AS first_quarter,
    max(number) // 4 AS last_year,
    max(number) % 4 + 1 AS last_quarter,
    dear,
    count(*) AS quarters,
    avg(cost) AS mean_cost_pct
FROM spells
GROUP BY source_code, destination_code, spell, dear
