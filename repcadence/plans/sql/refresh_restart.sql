WITH readings AS (
    SELECT 'restarted' AS phase, * FROM finished_monthly
    UNION ALL
    SELECT 'stopped', * FROM finished_monthly
    WHERE month_start_date < DATE '2026-03-01'
    QUALIFY sum(issued_quote_count + accepted_quote_count + booked_sales_count) OVER (
        PARTITION BY rep_id, home_branch_id, operational_branch_id, project_type_id, customer_id
    ) > 0
)
SELECT phase, month_start_date, count(*) AS row_count,
       sum(termination_repress)::BIGINT AS repressed_rows, count(budget_tier) AS tiered_rows,
       sum(issued_quote_count)::BIGINT AS issued_quote_count,
       sum(booked_sales_dollars)::DECIMAL(18, 2) AS booked_sales_dollars
FROM readings GROUP BY ALL
