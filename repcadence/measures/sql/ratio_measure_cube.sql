WITH totals AS (
    SELECT grouping(region, building_type, customer_segment, month_start_date)::INT AS rolled_up,
           region, building_type, customer_segment, month_start_date,
           sum(COLUMNS('_quote_count$'))::BIGINT,
           coalesce(sum(COLUMNS('^booked_sales_d')), 0)::DECIMAL(18, 2)
    FROM calendar_daily
    LEFT JOIN dim_branch ON branch_id = home_branch_id
    LEFT JOIN dim_project_type USING (project_type_id)
    LEFT JOIN dim_customer_account USING (customer_id)
    GROUP BY CUBE (region, building_type, customer_segment, month_start_date)
    HAVING count(*) > 0
)
SELECT *, if(issued_quote_count = 0, 0, accepted_quote_count / issued_quote_count) AS closed_rate,
       if(booked_sales_dollars = 0, 0,
           booked_sales_direct_margin::DOUBLE / booked_sales_dollars::DOUBLE)
           AS direct_margin_rate
FROM totals
