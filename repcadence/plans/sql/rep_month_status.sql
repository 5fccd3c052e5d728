SELECT rep_id, month_start_date, count(*) AS fact_rows,
       sum(f.booked_sales_dollars)::DECIMAL(18, 2) AS booked_sales_dollars,
       sum(f.booked_sales_dollars_last3months)::DECIMAL(18, 2) AS booked_sales_dollars_last3months,
       sum(f.booked_sales_dollars_last12months)::DECIMAL(18, 2) AS booked_sales_dollars_last12months,
       count(*) FILTER (f.booked_sales_dollars_last3months >= 3 * 30000)
           AS low_focus_series_last3months,
       count(*) FILTER (f.booked_sales_dollars_last3months >= 3 * 15000)
           AS medium_focus_series_last3months,
       count(*) FILTER (f.booked_sales_dollars_last12months >= 12 * 30000)
           AS low_focus_series_last12months,
       count(*) FILTER (f.booked_sales_dollars_last12months >= 12 * 15000)
           AS medium_focus_series_last12months,
       has_monthly_goal_flag, termination_repress, budget_tier, three_month_booked_tier,
       twelve_month_booked_tier
FROM finished_monthly f
GROUP BY ALL
