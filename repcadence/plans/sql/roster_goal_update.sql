WITH old_roster AS (
    SELECT rep_id, hire_date, true AS rostered,
           if(termination_date < DATE '2026-01-01', termination_date, NULL) AS termination_date
    FROM dim_sales_rep WHERE hire_date IS NULL OR hire_date < DATE '2026-01-01'
), old_goals AS (
    SELECT *, true AS has_goal FROM goals WHERE month_start_date < DATE '2026-01-01'
), now AS (
    SELECT rep_id, month_start_date, has_monthly_goal_flag, termination_repress, budget_tier,
           three_month_booked_tier, twelve_month_booked_tier, count(*) AS fact_rows,
           sum(booked_sales_dollars) AS booked, max(booked_sales_dollars_last3months) AS best3,
           max(booked_sales_dollars_last12months) AS best12
    FROM finished_monthly GROUP BY ALL
), compared AS (
    SELECT *, coalesce(has_goal, false)::INT AS has_monthly_goal_flag_before,
           coalesce(termination_date < month_start_date, false)::INT AS termination_repress_before,
           if(hire_date > last_day(month_start_date), 'NA',
              if(month_start_date - hire_date < 180, '1-New Hire', NULL)) AS fixed,
           if(rostered AND termination_repress_before = 0, [
               coalesce(fixed, if(goal_amount IS NULL, '6-No Monthly Goal', earned[1 + len(
                   [s FOR s IN goal_shares
                    IF goal_amount <> 0 AND booked * sign(goal_amount) >= s * abs(goal_amount)])])),
               coalesce(fixed, earned[1 + len([a FOR a IN monthly_averages IF best3 >= 3 * a])]),
               coalesce(fixed, earned[1 + len([a FOR a IN monthly_averages IF best12 >= 12 * a])])
           ], NULL) AS tiers
    FROM now LEFT JOIN old_roster USING (rep_id)
    LEFT JOIN old_goals USING (rep_id, month_start_date), tier_scale
)
SELECT rep_id, month_start_date, fact_rows, has_monthly_goal_flag_before,
       termination_repress_before, tiers[1] AS budget_tier_before,
       tiers[2] AS three_month_booked_tier_before, tiers[3] AS twelve_month_booked_tier_before,
       has_monthly_goal_flag, termination_repress, budget_tier, three_month_booked_tier,
       twelve_month_booked_tier
FROM compared
WHERE has_monthly_goal_flag_before <> has_monthly_goal_flag
   OR termination_repress_before <> termination_repress
   OR tiers[1] IS DISTINCT FROM budget_tier
   OR tiers[2] IS DISTINCT FROM three_month_booked_tier
   OR tiers[3] IS DISTINCT FROM twelve_month_booked_tier
