SELECT b.home_branch_id, week_start_date,
       coalesce(sum(revenue_amt), 0)::DECIMAL(18, 2) AS booked_sales_dollars,
       count(DISTINCT on_date) FILTER (is_weekday)::INT AS business_days,
       booked_sales_dollars::DOUBLE / business_days AS booked_per_day
FROM (SELECT DISTINCT home_branch_id FROM active_series) b
JOIN calendar ON true
LEFT JOIN lines l ON booked_date = on_date
    AND l.home_branch_id IS NOT DISTINCT FROM b.home_branch_id
GROUP BY b.home_branch_id, week_start_date
