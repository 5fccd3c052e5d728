WITH held AS (
    SELECT rep_id, month_start_date, unnest(['budget', 'three_month', 'twelve_month']) AS tier_kind,
           unnest([budget_tier, three_month_booked_tier, twelve_month_booked_tier]) AS tier
    FROM outside_tiers
),
moves AS (
    SELECT a.tier_kind, (a.month_start_date + INTERVAL 1 MONTH)::DATE AS month_start_date,
           a.tier AS from_tier, coalesce(b.tier, 'Departed') AS to_tier, count(*) AS rep_count
    FROM held a
    LEFT JOIN held b ON b.rep_id = a.rep_id AND b.tier_kind = a.tier_kind
                    AND b.month_start_date = a.month_start_date + INTERVAL 1 MONTH
    WHERE a.month_start_date < DATE '2026-03-01'
    GROUP BY ALL
)
SELECT *, rep_count / sum(rep_count) OVER (PARTITION BY tier_kind, month_start_date, from_tier)
    AS share
FROM moves
