WITH late AS (
    SELECT rep_id, month_start_date, count(*) AS late_lines,
           coalesce(sum(revenue_amt), 0) AS dollars
    FROM calendar_lines WHERE entered_at >= month_start_date + INTERVAL 1 MONTH
    GROUP BY ALL
),
restated AS (
    SELECT *, (booked_sales_dollars - dollars)::DECIMAL(18, 2) AS booked_at_close
    FROM late JOIN rep_tiers USING (rep_id, month_start_date)
)
SELECT rep_id, month_start_date, late_lines, booked_at_close, booked_sales_dollars AS booked_final,
       if(list_contains(earned, budget_tier), earned[1 + len([
           s FOR s IN goal_shares
           IF goal_amount <> 0 AND (booked_at_close - s * goal_amount) * sign(goal_amount) >= 0
       ])], budget_tier) AS tier_at_close,
       budget_tier AS tier_final
FROM restated, tier_scale
