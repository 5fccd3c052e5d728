WITH rules(scenario, new_hire_days, shares, averages, whole_book) AS (
    VALUES ('current', 180, [0.5, 0.75, 1], [15000, 30000], false),
           ('whole_book', 180, [0.5, 0.75, 1], [15000, 30000], true),
           ('year_to_ramp', 365, [0.5, 0.75, 1], [15000, 30000], false),
           ('stricter', 180, [0.6, 0.85, 1.1], [20000, 40000], false)
),
reps AS (
    SELECT rep_id, goal_amount, days_since_hire, fixed_tier, sum(booked_sales_dollars) AS booked,
           sum(booked_sales_dollars_last3months) AS sum3,
           max(booked_sales_dollars_last3months) AS best3,
           sum(booked_sales_dollars_last12months) AS sum12,
           max(booked_sales_dollars_last12months) AS best12
    FROM monthly JOIN roster_months USING (rep_id, month_start_date)
    WHERE month_start_date = DATE '2026-03-01' AND NOT has_left
      AND job_family_grouping = 'Outside Sales'
    GROUP BY ALL
),
earned_tiers AS (
    SELECT *,
           unnest(['budget', 'three_month', 'twelve_month']) AS tier_kind,
           unnest([
               if(goal_amount IS NULL, '6-No Monthly Goal', earned[1 + len([
                   s FOR s IN shares
                   IF goal_amount <> 0 AND (booked - s * goal_amount) * sign(goal_amount) >= 0
               ])]),
               earned[1 + len([a FOR a IN averages IF if(whole_book, sum3, best3) >= 3 * a])],
               earned[1 + len([a FOR a IN averages IF if(whole_book, sum12, best12) >= 12 * a])]
           ]) AS earned_tier
    FROM reps, rules, tier_scale
),
placed AS (
    SELECT scenario, tier_kind, rep_id,
           if(fixed_tier = 'NA', 'NA',
              if(days_since_hire < new_hire_days, '1-New Hire', earned_tier)) AS tier
    FROM earned_tiers
)
SELECT p.scenario, tier_kind, p.tier, count(*) AS rep_count,
       count(*) FILTER (p.tier <> today.tier) AS moved_in
FROM placed p JOIN (FROM placed WHERE scenario = 'current') today USING (rep_id, tier_kind)
GROUP BY ALL
