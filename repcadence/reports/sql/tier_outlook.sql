WITH RECURSIVE states AS (SELECT unnest(earned) AS tier FROM tier_scale),
moves AS (
    SELECT a.budget_tier AS from_tier, b.budget_tier AS to_tier, count(*) AS n
    FROM outside_tiers a
    JOIN outside_tiers b
      ON b.rep_id = a.rep_id AND b.month_start_date = a.month_start_date + INTERVAL 1 MONTH
    GROUP BY ALL
),
step AS (
    SELECT from_tier, to_tier, coalesce(
        coalesce(n, 0) / sum(n) OVER (PARTITION BY from_tier), (from_tier = to_tier)::DOUBLE
    ) AS probability
    FROM (SELECT a.tier AS from_tier, b.tier AS to_tier FROM states a, states b)
    LEFT JOIN moves USING (from_tier, to_tier)
),
outlook AS (
    SELECT from_tier, to_tier, 1 AS months_ahead, probability FROM step
    UNION ALL
    SELECT o.from_tier, s.to_tier, months_ahead + 1, sum(o.probability * s.probability)
    FROM outlook o JOIN step s ON s.from_tier = o.to_tier
    WHERE months_ahead < 12 GROUP BY ALL
)
SELECT * FROM outlook
