WITH held(table_name, key_id, key_month) AS (
    SELECT 'fact_rep_goals', rep_id, month_start_date FROM fact_rep_goals
    UNION ALL SELECT 'dim_branch', branch_id, NULL FROM dim_branch
    UNION ALL SELECT 'dim_sales_rep', rep_id, NULL FROM dim_sales_rep
    UNION ALL SELECT 'dim_customer_account', customer_id, NULL FROM dim_customer_account
    UNION ALL SELECT 'dim_project_type', project_type_id, NULL FROM dim_project_type
    UNION ALL SELECT 'fact_quote_events', quote_id, NULL FROM fact_quote_events
    UNION ALL SELECT 'fact_booked_sales_lines', order_line_id, NULL FROM fact_booked_sales_lines
)
SELECT *, count(*) AS row_count FROM held GROUP BY ALL HAVING row_count > 1
