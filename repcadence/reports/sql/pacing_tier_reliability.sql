WITH paced AS (
    SELECT r.goal_amount, r.booked,
           (SELECT count(*) FROM calendar d
            WHERE d.is_weekday AND d.month_start_date = c.month_start_date) AS all_days,
           (SELECT count(*) FROM calendar d
            WHERE d.is_weekday AND d.on_date BETWEEN c.month_start_date AND c.on_date) AS elapsed,
           (SELECT coalesce(sum(revenue_amt), 0) FROM lines l
            WHERE l.rep_id = r.rep_id
              AND l.booked_date BETWEEN c.month_start_date AND c.on_date) AS so_far
    FROM outside_activity r JOIN calendar c USING (month_start_date)
    WHERE c.is_weekday AND r.goal_amount > 0 AND NOT r.has_left AND r.fixed_tier IS NULL
),
judged AS (
    SELECT *,
           earned[1 + len([
               s FOR s IN goal_shares IF so_far * all_days >= s * goal_amount * elapsed
           ])] AS pacing_tier,
           earned[1 + len([s FOR s IN goal_shares IF booked >= s * goal_amount])] AS final_tier
    FROM paced, tier_scale
)
SELECT elapsed::INT AS elapsed_days, pacing_tier, count(*) AS rep_months,
       avg((pacing_tier = final_tier)::INT) AS same_tier_share,
       avg((booked >= goal_amount)::INT) AS goal_reached_share
FROM judged
GROUP BY ALL
