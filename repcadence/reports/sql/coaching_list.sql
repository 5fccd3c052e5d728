WITH listed AS (
    SELECT rep_id, home_branch_id, budget_tier, three_month_booked_tier, twelve_month_booked_tier,
           len([
               tier FOR tier IN [budget_tier, three_month_booked_tier, twelve_month_booked_tier]
               IF tier = '2-High Focus'
           ])::INT AS high_focus_signals,
           if(t.goal_amount > booked, t.goal_amount - booked, 0)::DECIMAL(18, 2) AS shortfall,
           issued_last3::BIGINT AS issued_quotes_last3months
    FROM rep_tiers t JOIN outside_activity USING (rep_id, month_start_date)
    WHERE month_start_date = DATE '2026-03-01'
)
SELECT *, row_number() OVER (
    PARTITION BY home_branch_id ORDER BY high_focus_signals DESC, shortfall DESC, rep_id
) AS priority
FROM listed WHERE high_focus_signals > 0
