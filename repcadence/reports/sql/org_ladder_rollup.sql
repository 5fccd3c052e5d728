SELECT u.unit_id, m.month_start_date, count(DISTINCT b.branch_id) AS branch_count,
       coalesce(sum(issued_quote_count), 0)::BIGINT AS issued_quote_count,
       coalesce(sum(accepted_quote_count), 0)::BIGINT AS accepted_quote_count,
       coalesce(sum(booked_sales_dollars), 0)::DECIMAL(18, 2) AS booked_sales_dollars
FROM dim_org_unit u
JOIN calendar_months m ON true
LEFT JOIN unit_branches b ON b.unit_id = u.unit_id
LEFT JOIN calendar_daily d ON home_branch_id = b.branch_id
    AND d.month_start_date = m.month_start_date
GROUP BY ALL
