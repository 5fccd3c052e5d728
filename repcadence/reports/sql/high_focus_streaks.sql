WITH struggling AS (
    SELECT *, month_start_date
              - to_months(row_number() OVER (PARTITION BY rep_id ORDER BY month_start_date)::INT)
                  AS run
    FROM outside_tiers WHERE budget_tier = '2-High Focus'
),
streaks AS (
    SELECT rep_id, min(month_start_date) AS first_month, max(month_start_date) AS last_month,
           count(*)::INT AS month_count,
           sum(goal_amount - booked_sales_dollars)::DECIMAL(18, 2) AS shortfall
    FROM struggling GROUP BY rep_id, run HAVING count(*) > 1
)
SELECT s.*, t.budget_tier AS next_tier
FROM streaks s
LEFT JOIN rep_tiers t ON t.rep_id = s.rep_id AND t.month_start_date = last_month + INTERVAL 1 MONTH
