SELECT budget_tier, count(*) AS rep_count
FROM outside_tiers WHERE month_start_date = DATE '2026-03-01'
GROUP BY ALL ORDER BY ALL
