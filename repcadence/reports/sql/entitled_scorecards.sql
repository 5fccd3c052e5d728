WITH granted AS (
    SELECT login_name, branch_id FROM access_grants
    UNION
    SELECT login_name, b.branch_id FROM access_grants JOIN unit_branches b USING (unit_id)
)
SELECT login_name, m.month_start_date, count(DISTINCT branch_id) AS branch_count,
       count(*) FILTER (kind = 'issue') AS issued_quote_count,
       coalesce(sum(dollars) FILTER (kind = 'booking'), 0)::DECIMAL(18, 2) AS booked_sales_dollars,
       count(DISTINCT customer_id) FILTER (kind = 'booking') AS booking_customers
FROM granted
JOIN calendar_months m ON login_name IS NOT NULL
LEFT JOIN calendar_events e ON home_branch_id = branch_id
    AND e.month_start_date = m.month_start_date
GROUP BY ALL
