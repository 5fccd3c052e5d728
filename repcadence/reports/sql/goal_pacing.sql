WITH so_far AS (
    SELECT r.*, (
        SELECT coalesce(sum(revenue_amt), 0) FROM lines
        WHERE rep_id = r.rep_id AND booked_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-17'
    ) AS booked
    FROM roster_months r WHERE month_start_date = DATE '2026-03-01' AND NOT has_left
)
SELECT rep_id, booked::DECIMAL(18, 2) AS booked_to_date, goal_amount,
       goal_amount::DOUBLE * 12 / 22 AS paced_goal,
       if(goal_amount = 0, NULL, booked::DOUBLE / paced_goal) AS pace,
       coalesce(fixed_tier, if(goal_amount IS NULL, '6-No Monthly Goal', earned[1 + len([
           s FOR s IN goal_shares
           IF goal_amount <> 0 AND (booked * 22 - s * goal_amount * 12) * sign(goal_amount) >= 0
       ])])) AS pacing_tier
FROM so_far, tier_scale
