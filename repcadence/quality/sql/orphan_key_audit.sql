WITH orphans(table_name, column_name, missing_id) AS (
    SELECT 'dim_sales_rep', 'home_branch_id', home_branch_id
    FROM dim_sales_rep ANTI JOIN dim_branch ON branch_id = home_branch_id
    UNION ALL
    SELECT 'fact_quote_events', 'project_type_id', project_type_id
    FROM quotes ANTI JOIN dim_project_type USING (project_type_id)
    UNION ALL
    SELECT 'fact_quote_events', 'customer_id', customer_id
    FROM quotes ANTI JOIN dim_customer_account USING (customer_id)
    UNION ALL
    SELECT 'fact_booked_sales_lines', 'project_type_id', project_type_id
    FROM lines ANTI JOIN dim_project_type USING (project_type_id)
    UNION ALL
    SELECT 'fact_booked_sales_lines', 'customer_id', customer_id
    FROM lines ANTI JOIN dim_customer_account USING (customer_id)
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
